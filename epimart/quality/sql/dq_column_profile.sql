WITH tables(table_name, fields) AS (
    SELECT 'raw_cases', to_json(t) FROM raw_cases AS t
    UNION ALL SELECT 'raw_treated', to_json(t) FROM raw_treated AS t
    UNION ALL SELECT 'raw_recovered', to_json(t) FROM raw_recovered AS t
    UNION ALL SELECT 'raw_successes', to_json(t) FROM raw_successes AS t
    UNION ALL SELECT 'raw_suspects', to_json(t) FROM raw_suspects AS t
    UNION ALL SELECT 'raw_deaths', to_json(t) FROM raw_deaths AS t
    UNION ALL SELECT 'raw_children', to_json(t) FROM raw_children AS t
    UNION ALL SELECT 'raw_case_totals', to_json(t) FROM raw_case_totals AS t
    UNION ALL SELECT 'raw_diseases', to_json(t) FROM raw_diseases AS t
), cells AS (
    SELECT table_name, column_name, fields IS NOT NULL AS is_row, (fields ->> column_name) AS value,
        if(data_type = 'VARCHAR', length(value), try_cast(value AS BIGINT)) AS size
    FROM information_schema.columns LEFT JOIN tables USING (table_name)
    WHERE starts_with(table_name, 'raw_') AND table_name <> 'raw_cases_next'
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    min(size) AS lowest, max(size) AS highest
FROM cells
GROUP BY table_name, column_name
