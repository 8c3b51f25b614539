-- uses: mart_region
SELECT tahun, kode_kabupaten_kota, total_kasus, count(*) OVER down AS regions_at_or_above,
    (sum(total_kasus) OVER down)::BIGINT AS cumulative_kasus,
    100 * cumulative_kasus / sum(total_kasus) OVER (PARTITION BY tahun) AS cumulative_share
FROM mart_region
WINDOW down AS (PARTITION BY tahun ORDER BY total_kasus DESC)
