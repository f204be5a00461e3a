SELECT * FROM raw_totals()
