SELECT date_key AS date_id, date_of(date_key) AS full_date, * EXCLUDE (date_key, date_serial) FROM date_dim
