WITH stored AS (
    SELECT kode_kabupaten_kota, tahun, jenis_kelamin, sum(if(jumlah_kasus > 0, jumlah_kasus, 0)) AS was
    FROM raw_cases
    GROUP BY ALL
), released AS (
    SELECT kode_kabupaten_kota, tahun, jenis_kelamin, sum(if(jumlah_kasus > 0, jumlah_kasus, 0)) AS becomes
    FROM raw_cases_next
    WHERE kode_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL AND jenis_kelamin IS NOT NULL
    GROUP BY ALL
)
SELECT tahun, count(*) - count(was) AS new_keys, count(*) FILTER (becomes <> was) AS revised_keys,
    count(*) FILTER (becomes = was) AS unchanged_keys, sum(becomes - ifnull(was, 0))::BIGINT AS case_change
FROM released LEFT JOIN stored USING (kode_kabupaten_kota, tahun, jenis_kelamin)
GROUP BY ALL
