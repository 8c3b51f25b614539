-- uses: all_reports
SELECT * FROM all_reports
WHERE kode_kabupaten_kota IS NOT NULL AND jumlah > 0 AND tahun BETWEEN 2010 AND 2025
