SELECT * REPLACE (jumlah_kasus::BIGINT AS jumlah_kasus)
FROM (
    SELECT *, 'KEPT' AS origin
    FROM raw_cases ANTI JOIN raw_cases_next USING (kode_kabupaten_kota, tahun, jenis_kelamin)
    UNION ALL
    SELECT *, 'REPLACED'
    FROM raw_cases_next SEMI JOIN raw_cases USING (kode_kabupaten_kota, tahun, jenis_kelamin)
    UNION ALL
    SELECT *, 'INSERTED'
    FROM raw_cases_next ANTI JOIN raw_cases USING (kode_kabupaten_kota, tahun, jenis_kelamin)
    WHERE kode_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL AND jenis_kelamin IS NOT NULL
)
