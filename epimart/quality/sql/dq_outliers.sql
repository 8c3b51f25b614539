-- uses: mart_region
WITH regions AS (
    SELECT *, total_kasus AS x, avg(x) OVER () AS mean, stddev_samp(x) OVER () AS sd,
        quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
    FROM mart_region
    WHERE tahun = 2019
)
SELECT 'Outlier Detection' AS check_type, kode_kabupaten_kota, nama_kabupaten_kota, total_kasus,
    round(mean)::BIGINT AS avg_cases, round(sd)::BIGINT AS stddev_cases,
    CASE WHEN x - q3 > 1.5 * (q3 - q1) THEN 'HIGH OUTLIER (IQR Method)'
        WHEN q1 - x > 1.5 * (q3 - q1) THEN 'LOW OUTLIER (IQR Method)'
        WHEN x - mean > 2 * sd THEN 'HIGH OUTLIER (2-Sigma Method)'
        WHEN mean - x > 2 * sd THEN 'LOW OUTLIER (2-Sigma Method)' END AS outlier_status
FROM regions
WHERE outlier_status IS NOT NULL
