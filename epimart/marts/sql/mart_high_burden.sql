-- uses: mart_region
SELECT kode_kabupaten_kota, nama_kabupaten_kota, tahun,
    (total_kasus + 5) // 10 * 0.01 AS incidence_rate, 100000::BIGINT AS population_estimate,
    if(total_kasus > 5000, 'VERY HIGH', 'HIGH') AS burden_category,
    if(total_kasus > 5000, 1, 2) AS priority_level
FROM mart_region
WHERE tahun = 2019 AND total_kasus > 3000
