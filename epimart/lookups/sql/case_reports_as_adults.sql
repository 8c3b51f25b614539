-- uses: countable_reports
SELECT id, kode_kabupaten_kota, tahun, if(kategori = 'LAKI-LAKI', 1, 2)::BIGINT AS demografi_id,
    jumlah::INT AS jumlah_kasus
FROM countable_reports
WHERE table_name = 'raw_cases' AND kategori IN ('LAKI-LAKI', 'PEREMPUAN')
