-- uses: fact_rows, fact_append_new, region_members, time_members
WITH release AS (FROM raw_cases_next), members AS (
    SELECT table_name, member, bool_or(NOT is_new) AS kept, bool_or(is_new) AS released
    FROM (
        SELECT 'dim_wilayah' AS table_name, kode_kabupaten_kota AS member, false AS is_new FROM region_members
        UNION ALL SELECT 'dim_waktu', tahun::TEXT, false FROM time_members
        UNION ALL SELECT 'dim_waktu', tahun::TEXT, true FROM release WHERE tahun >= 2010
        UNION ALL SELECT 'dim_wilayah', kode_kabupaten_kota, true FROM release WHERE nama_kabupaten_kota IS NOT NULL
    )
    WHERE member IS NOT NULL
    GROUP BY ALL
), candidates(candidate) AS (VALUES ('BUILD'), ('INSERT ALL'), ('PRUNE'), ('APPEND')),
counted(candidate, table_name, row_count, repeated, dangling) AS (
    SELECT candidate, table_name,
        sum(CASE candidate WHEN 'BUILD' THEN kept::INT WHEN 'INSERT ALL' THEN kept::INT + released::INT
            WHEN 'PRUNE' THEN (kept AND released)::INT ELSE (kept OR released)::INT END),
        2 * count(*) FILTER (candidate = 'INSERT ALL' AND kept AND released), 0
    FROM candidates, (SELECT unnest(['dim_wilayah', 'dim_waktu']) AS table_name) LEFT JOIN members USING (table_name)
    GROUP BY ALL
    UNION ALL
    SELECT candidate, 'dim_demografi', 4, 0, 0 FROM candidates
    UNION ALL
    SELECT candidate, 'fact_tuberkulosis',
        if(candidate = 'APPEND', (SELECT count(*) FROM fact_append_new), (SELECT count(*) FROM fact_rows)), 0,
        if(candidate <> 'PRUNE', 0, (
            SELECT count(*) FROM fact_rows
            WHERE kode_kabupaten_kota NOT IN (SELECT member FROM members WHERE released AND table_name = 'dim_wilayah')
                OR tahun::TEXT NOT IN (SELECT member FROM members WHERE released AND table_name = 'dim_waktu')))
    FROM candidates
)
SELECT candidate, table_name, ifnull(row_count, 0)::BIGINT AS row_count, 0::BIGINT AS primary_violations,
    repeated::BIGINT AS unique_violations, dangling::BIGINT AS foreign_violations,
    sum(repeated + dangling) OVER (PARTITION BY candidate) = 0 AS accepted
FROM counted
