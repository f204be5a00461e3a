SELECT * RENAME (
    fund_size_fx_date_key AS fund_size_fx_date, first_close_date_key AS first_close_date,
    final_close_date_key AS final_close_date, status AS fund_status
)
FROM (
    SELECT * EXCLUDE (first_close_date_serial, final_close_date_serial) REPLACE (
        date_of(fund_size_fx_date_key) AS fund_size_fx_date_key, date_of(first_close_date_key) AS first_close_date_key,
        date_of(final_close_date_key) AS final_close_date_key
    )
    FROM funds
)
