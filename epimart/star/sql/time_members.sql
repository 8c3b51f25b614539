SELECT DISTINCT tahun::BIGINT AS waktu_id, tahun,
    [4, 1, 2, 3][tahun % 4 + 1] AS kuartal, 2 - tahun % 2 AS semester
FROM raw_cases
WHERE tahun >= 2010
