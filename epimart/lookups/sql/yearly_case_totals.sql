-- uses: countable_reports
SELECT kode_kabupaten_kota, tahun, sum(jumlah)::BIGINT AS total_kasus
FROM countable_reports
WHERE table_name = 'raw_case_totals'
GROUP BY ALL
