-- uses: parsed_lines
SELECT file_id, line_no, target_table, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
