WITH turns AS (
    SELECT file_id, file_name, delivered_at, row_number() OVER (PARTITION BY file_name ORDER BY file_id) AS turn
    FROM extract_files
), typed AS (
    SELECT file_id, line_no, source_table, fields[1]::BIGINT AS record_id,
        list(CASE WHEN data_type = 'VARCHAR' THEN fields[ordinal_position]
                  ELSE try_cast(fields[ordinal_position] AS DECIMAL(38, 10))::VARCHAR END
             ORDER BY ordinal_position) AS content
    FROM judged_lines() JOIN raw_columns() ON table_name = source_table
    WHERE reason IS NULL GROUP BY ALL
), records AS MATERIALIZED (
    SELECT * FROM typed JOIN turns USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, record_id ORDER BY line_no DESC) = 1
), versions AS (
    SELECT file_name, source_table, record_id, min(file_id) AS file_id, arg_min(line_no, turn) AS line_no,
        arg_min(delivered_at, turn) AS valid_from, count(*) AS deliveries, max(turn) + 1 AS ends
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY file_name, source_table, record_id, content ORDER BY turn)
                    AS island
          FROM records)
    GROUP BY file_name, source_table, record_id, content, island
)
SELECT v.file_name, v.source_table, v.record_id, v.file_id, v.line_no, valid_from, t.delivered_at AS valid_to,
    deliveries,
    CASE WHEN r.file_id IS NOT NULL THEN 'CHANGED' WHEN t.file_id IS NOT NULL THEN 'DROPPED' END AS end_reason
FROM versions v
LEFT JOIN turns t ON t.file_name = v.file_name AND t.turn = ends
LEFT JOIN records r ON r.file_id = t.file_id AND r.source_table = v.source_table AND r.record_id = v.record_id
