SELECT id, kode_kabupaten_kota AS region_code, nama_kabupaten_kota AS region,
    CASE WHEN ltrim(nama_kabupaten_kota, ' ') ILIKE 'KOTA%' THEN 'URBAN'
        WHEN ltrim(nama_kabupaten_kota, ' ') ILIKE 'KAB%' THEN 'RURAL' ELSE 'UNKNOWN' END AS area_type,
    tahun AS year, jenis_kelamin AS sex, jumlah_kasus AS cases
FROM raw_cases
