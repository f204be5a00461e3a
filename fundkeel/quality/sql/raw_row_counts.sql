SELECT table_name, row_count FROM raw_totals()
