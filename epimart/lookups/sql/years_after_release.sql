SELECT tahun::BIGINT AS waktu_id, tahun, [4, 1, 2, 3][tahun % 4 + 1] AS kuartal, 2 - tahun % 2 AS semester
FROM (SELECT tahun FROM raw_cases UNION SELECT tahun FROM raw_cases_next)
WHERE tahun >= 2010
