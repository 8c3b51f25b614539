-- uses: csv_rejects
WITH headers AS (
    SELECT table_name AS target_table, string_agg(column_name, ',' ORDER BY ordinal_position) AS header
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name <> 'raw_cases_next'
    GROUP BY ALL
), files AS (
    SELECT file_id, count(*) FILTER (line_no <> 1) AS data_lines, count(reason) AS rejected_lines,
        count(*) FILTER (line_no = 1 AND line_text IN (header, chr(65279) || header)) > 0 AS header_matches,
        list([line_no::TEXT, target_table, line_text] ORDER BY line_no) AS content
    FROM csv_lines
    LEFT JOIN csv_rejects USING (file_id, line_no, target_table, line_text)
    LEFT JOIN headers USING (target_table)
    GROUP BY file_id
)
SELECT * EXCLUDE (content), nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM files
