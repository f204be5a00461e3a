SELECT nav_id, fund_id, fund_name, valuation_date, try_cast(paid_chf AS DECIMAL(18, 2)) AS cumulative_paid_in_chf,
    try_cast(returned_chf AS DECIMAL(18, 2)) AS cumulative_distributions_chf,
    try_cast(nav_amount_chf AS DECIMAL(18, 2)) AS nav_amount_chf,
    try_cast(round(COLUMNS('^(dpi|rvpi|tvpi)$'), 2) AS DECIMAL(10, 2)), is_even::INT AS break_even_flag
FROM positions() LEFT JOIN funds USING (fund_id)
ORDER BY fund_id, valuation_date NULLS FIRST, nav_id
LIMIT 1000
