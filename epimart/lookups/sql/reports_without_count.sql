FROM raw_cases WHERE jumlah_kasus IS NULL AND kode_kabupaten_kota IS NOT NULL
