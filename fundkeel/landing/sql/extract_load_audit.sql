WITH counted AS (
    SELECT file_id, file_name, source_table, expected_rows,
        (SELECT count(*) FROM extract_lines l WHERE l.file_id = f.file_id AND line_no <> 1) AS data_lines,
        coalesce(good, 0) AS accepted_rows
    FROM extract_files f
    LEFT JOIN (SELECT file_id, count(*) AS good FROM judged_lines() WHERE reason IS NULL GROUP BY ALL) USING (file_id)
)
SELECT *, data_lines - accepted_rows AS rejected_rows,
    CASE WHEN file_id < max(file_id) OVER (PARTITION BY file_name) THEN 'SUPERSEDED'
         WHEN expected_rows IS NULL THEN 'NO_EXPECTATION'
         WHEN accepted_rows < expected_rows THEN 'SHORT'
         WHEN accepted_rows > expected_rows THEN 'OVER'
         ELSE 'OK' END AS load_status
FROM counted
