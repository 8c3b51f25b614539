SELECT kode_provinsi, nama_provinsi, kode_kabupaten_kota, nama_kabupaten_kota
FROM raw_cases
GROUP BY ALL
