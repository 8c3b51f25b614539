-- uses: fact_rows, region_members
SELECT tahun,
    CASE WHEN ltrim(nama_kabupaten_kota, ' ') ILIKE 'KOTA%' THEN 'URBAN'
        WHEN ltrim(nama_kabupaten_kota, ' ') ILIKE 'KAB%' THEN 'RURAL' ELSE 'UNKNOWN' END AS area_type,
    count(DISTINCT kode_kabupaten_kota) AS regions, sum(jumlah_kasus)::BIGINT AS total_kasus,
    100 * total_kasus / sum(total_kasus) OVER (PARTITION BY tahun) AS case_share,
    100 * sum(jumlah_sembuh) / total_kasus AS recovery_rate,
    100 * sum(jumlah_meninggal) / total_kasus AS mortality_rate
FROM fact_rows JOIN region_members USING (kode_kabupaten_kota)
GROUP BY tahun, area_type
