-- The region dimension after the release, without its ids.
SELECT kode_provinsi, nama_provinsi, kode_kabupaten_kota, nama_kabupaten_kota, added
FROM (SELECT *, false AS added FROM raw_cases UNION ALL SELECT *, true FROM raw_cases_next)
WHERE kode_kabupaten_kota IS NOT NULL AND nama_kabupaten_kota IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kode_kabupaten_kota
    ORDER BY added, nama_kabupaten_kota, kode_provinsi NULLS LAST, nama_provinsi NULLS LAST
) = 1
