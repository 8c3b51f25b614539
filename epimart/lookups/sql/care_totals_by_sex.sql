-- uses: totals_by_sex
SELECT tahun, jenis_kelamin, sum(total) FILTER (table_name = 'raw_cases')::BIGINT AS cases,
    sum(total) FILTER (table_name = 'raw_treated')::BIGINT AS treated,
    sum(total) FILTER (table_name = 'raw_recovered')::BIGINT AS recovered, cases - treated AS untreated
FROM totals_by_sex
WHERE table_name IN ('raw_cases', 'raw_treated', 'raw_recovered')
GROUP BY tahun, jenis_kelamin
