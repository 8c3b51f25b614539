-- uses: region_members
SELECT id, kode_kabupaten_kota, jenis_kelamin, tahun, c.jumlah_kasus::BIGINT AS jumlah_kasus,
    CASE WHEN ifnull(c.jumlah_kasus, 0) <= 0 THEN 'COUNT'
        WHEN kode_kabupaten_kota IS NULL THEN 'CODE'
        WHEN ifnull(tahun, 0) NOT BETWEEN 2010 AND 2025 THEN 'YEAR'
        WHEN ifnull(jenis_kelamin, '') NOT IN ('LAKI-LAKI', 'PEREMPUAN') THEN 'SEX'
        WHEN r.nama_kabupaten_kota IS NULL THEN 'UNNAMED REGION' END AS reason
FROM raw_cases AS c LEFT JOIN region_members AS r USING (kode_kabupaten_kota)
WHERE reason IS NOT NULL
