SELECT table_name, column_name, required, count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND cell IS NULL) AS null_count, NOT (required AND null_count > 0) AS passed
FROM raw_cells()
GROUP BY table_name, column_name, required
