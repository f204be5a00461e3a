SELECT file_id, line_no, source_table, reason, column_name, line_text FROM judged_lines() WHERE reason IS NOT NULL
