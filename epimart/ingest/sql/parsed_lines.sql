-- Every data line with its fields and the reason, if any, for rejecting it.
WITH split AS (
    SELECT *,
        CASE WHEN target_table IN ('raw_suspects', 'raw_deaths', 'raw_children', 'raw_case_totals') THEN 8
            WHEN target_table IN ('raw_cases', 'raw_treated', 'raw_recovered', 'raw_successes',
                'raw_diseases') THEN 9 END AS width,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM csv_lines
    WHERE line_no <> 1
)
SELECT *,
    CASE WHEN width IS NULL THEN 'TARGET'
        WHEN NOT well_quoted OR len(fields) <> width THEN 'SHAPE'
        WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
            OR NOT regexp_full_match(fields[width - 2], '[+-]?[0-9]+')
            OR NOT regexp_full_match(fields[width], '[+-]?[0-9]+')
            OR try_cast(ifnull(fields[1], '0') AS BIGINT) IS NULL
            OR try_cast(ifnull(fields[width - 2], '0') AS INT) IS NULL
            OR try_cast(ifnull(fields[width], '0') AS INT) IS NULL THEN 'NUMBER'
        WHEN length(fields[2]) > 10 OR length(fields[4]) > 10 THEN 'LENGTH' END AS reason
FROM split
