-- uses: fact_rows, mart_region
WITH hundredths AS (
    SELECT ((sum(tingkat_kesembuhan) * 200)::BIGINT + count(*)) // nullif(2 * count(*), 0) AS recovery,
        ((sum(tingkat_kematian) * 200)::BIGINT + count(*)) // nullif(2 * count(*), 0) AS mortality,
        100 * count(*) FILTER (total_kasus > 3000) AS regions
    FROM mart_region
    WHERE tahun = 2019
), indicators(id, name, value, target, achievement, status) AS (
    SELECT 1, 'Total Kasus TB Provinsi', 100 * sum(jumlah_kasus)::BIGINT, 0, 0, 'ACTUAL' FROM fact_rows
    UNION ALL
    SELECT 2, 'Rata-rata Tingkat Kesembuhan', recovery, 85, (200 * recovery + 85) // 170, 'MONITORING'
    FROM hundredths
    UNION ALL
    SELECT 3, 'Rata-rata Tingkat Kematian', mortality, 5, 20 * (500 - mortality), 'MONITORING'
    FROM hundredths
    UNION ALL
    SELECT 4, 'Jumlah Kabupaten High Burden', regions, 10, 10000, 'ALERT' FROM hundredths
)
SELECT id::BIGINT AS kpi_id, name AS metric_name, value * 0.01 AS metric_value,
    target * 1.00 AS target_value, achievement * 0.01 AS achievement_rate, '2019' AS periode, status
FROM indicators
