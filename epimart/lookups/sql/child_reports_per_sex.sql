-- uses: countable_reports
SELECT id, kode_kabupaten_kota, tahun, unnest(['LAKI-LAKI', 'PEREMPUAN']) AS jenis_kelamin,
    'ANAK' AS kategori_usia, jumlah::INT AS jumlah_anak
FROM countable_reports
WHERE table_name = 'raw_children'
