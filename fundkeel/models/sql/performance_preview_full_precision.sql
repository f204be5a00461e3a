SELECT nav_id, fund_id, fund_name, valuation_date, paid_chf AS cumulative_paid_in_chf,
    returned_chf AS cumulative_distributions_chf, nav_amount_chf, dpi, rvpi, tvpi, is_even::INT AS break_even_flag
FROM positions() LEFT JOIN funds USING (fund_id)
ORDER BY fund_id, valuation_date NULLS FIRST, nav_id
LIMIT 1000
