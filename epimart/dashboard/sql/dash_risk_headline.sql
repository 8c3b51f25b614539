-- uses: fact_adult, region_members
WITH sums AS (
    SELECT kode_kabupaten_kota, nama_kabupaten_kota, ifnull(tahun::TEXT, 'ALL') AS periode,
        sum(jumlah_kasus)::BIGINT AS total_kasus,
        ((20000 * sum(jumlah_sembuh) + total_kasus) // (2 * total_kasus))::BIGINT * 0.01 AS recovery_rate,
        ((20000 * sum(jumlah_meninggal) + total_kasus) // (2 * total_kasus))::BIGINT * 0.01 AS mortality_rate
    FROM fact_adult JOIN region_members USING (kode_kabupaten_kota)
    GROUP BY kode_kabupaten_kota, nama_kabupaten_kota, ROLLUP (tahun)
)
SELECT *, count(DISTINCT kode_kabupaten_kota) OVER (PARTITION BY headline) AS regions
FROM (
    SELECT 'DANGER' AS headline, * FROM sums WHERE periode = 'ALL' AND mortality_rate > 5 AND recovery_rate < 50
    UNION ALL
    SELECT 'HIGHEST MORTALITY', * FROM sums WHERE periode = 'ALL' QUALIFY mortality_rate = max(mortality_rate) OVER ()
    UNION ALL
    SELECT 'LOWEST RECOVERY', * FROM sums WHERE periode <> 'ALL' QUALIFY recovery_rate = min(recovery_rate) OVER ()
)
