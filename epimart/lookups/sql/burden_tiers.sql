-- uses: mart_region
SELECT kode_kabupaten_kota, tahun, total_kasus,
    ['VERY HIGH', 'HIGH', 'MEDIUM', 'LOW'][priority_level] AS burden_category, priority_level
FROM (
    SELECT *,
        list_position([total_kasus > bound FOR bound IN [5000, 3000, 1000, 100]], true) AS priority_level
    FROM mart_region
)
