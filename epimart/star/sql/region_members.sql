-- The region dimension without its ids.
SELECT kode_provinsi, nama_provinsi, kode_kabupaten_kota, nama_kabupaten_kota
FROM raw_cases
WHERE kode_kabupaten_kota IS NOT NULL AND nama_kabupaten_kota IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY kode_kabupaten_kota
    ORDER BY nama_kabupaten_kota, kode_provinsi NULLS LAST, nama_provinsi NULLS LAST
) = 1
