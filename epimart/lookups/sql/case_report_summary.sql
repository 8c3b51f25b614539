-- uses: countable_reports
SELECT count(*) AS reports, sum(jumlah)::BIGINT AS total_kasus, avg(jumlah) AS mean_kasus
FROM countable_reports
WHERE table_name = 'raw_cases'
