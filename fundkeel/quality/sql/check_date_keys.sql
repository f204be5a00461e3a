WITH days(table_name, column_name, day_key, serial) AS (
    SELECT 'funds', 'fund_size_fx_date_key', fund_size_fx_date_key, NULL FROM funds
    UNION ALL SELECT 'funds', 'first_close_date_key', first_close_date_key, first_close_date_serial FROM funds
    UNION ALL SELECT 'funds', 'final_close_date_key', final_close_date_key, final_close_date_serial FROM funds
    UNION ALL SELECT 'commitments', 'commitment_date_key', commitment_date_key, commitment_date_serial FROM commitments
    UNION ALL SELECT 'cashflows', 'date_key', date_key, date_serial FROM cashflows
    UNION ALL SELECT 'cashflows', 'notice_date_key', notice_date_key, notice_date_serial FROM cashflows
    UNION ALL SELECT 'cashflows', 'due_date_key', due_date_key, due_date_serial FROM cashflows
    UNION ALL SELECT 'fund_navs', 'valuation_date_key', valuation_date_key, valuation_date_serial FROM fund_navs
    UNION ALL SELECT 'date_dim', 'date_key', date_key, date_serial FROM date_dim
    UNION ALL SELECT 'asset_master', 'entry_date_key', entry_date_key, entry_date_serial FROM asset_master
    UNION ALL SELECT 'asset_master', 'exit_date_key', exit_date_key, exit_date_serial FROM asset_master
    UNION ALL SELECT 'fx_rates', 'date_key', date_key, date_serial FROM fx_rates
    UNION ALL SELECT 'investor_cashflows', 'date_key', date_key, date_serial FROM investor_cashflows
    UNION ALL SELECT 'asset_snapshots', 'valuation_date_key', valuation_date_key, valuation_date_serial
        FROM asset_snapshots
)
SELECT table_name, column_name, count(day_key) AS filled_rows, count(day_key) FILTER (d IS NULL) AS unreal_rows,
    count(d) FILTER (column_name <> 'fund_size_fx_date_key' AND d - DATE '1899-12-30' IS DISTINCT FROM serial)
        AS serial_mismatches,
    min(d) AS first_date, max(d) AS last_date
FROM raw_columns() LEFT JOIN (SELECT *, date_of(day_key) AS d FROM days) USING (table_name, column_name)
WHERE suffix(column_name, 'date_key')
GROUP BY ALL
