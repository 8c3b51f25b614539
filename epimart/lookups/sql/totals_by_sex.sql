-- uses: countable_reports
SELECT table_name, kode_kabupaten_kota, tahun, kategori AS jenis_kelamin, sum(jumlah)::BIGINT AS total
FROM countable_reports
WHERE kategori IN ('LAKI-LAKI', 'PEREMPUAN')
GROUP BY ALL
