-- uses: countable_reports
SELECT tahun, count(DISTINCT kode_kabupaten_kota) AS regions
FROM countable_reports
WHERE table_name = 'raw_cases'
GROUP BY ALL
