-- uses: mart_region, region_members
SELECT kode_provinsi, tahun, count(*) AS regions, sum(m.total_kasus)::BIGINT AS total_kasus,
    ((sum(tingkat_kesembuhan) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS mean_recovery,
    ((sum(tingkat_kematian) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS mean_mortality,
    count(*) FILTER (m.total_kasus > 5000) AS tier_very_high,
    count(*) FILTER (m.total_kasus BETWEEN 3001 AND 5000) AS tier_high,
    count(*) FILTER (m.total_kasus BETWEEN 1001 AND 3000) AS tier_medium,
    count(*) FILTER (m.total_kasus BETWEEN 101 AND 1000) AS tier_low
FROM mart_region AS m JOIN region_members USING (kode_kabupaten_kota)
GROUP BY kode_provinsi, tahun
