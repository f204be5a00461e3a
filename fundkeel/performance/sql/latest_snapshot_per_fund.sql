SELECT fund_id, fund_name, valuation_date, paid_chf AS cumulative_paid_in_chf,
    returned_chf AS cumulative_distributions_chf, nav_amount_chf, nav_amount_chf + returned_chf AS total_value_chf,
    dpi, rvpi, tvpi, is_even::INT AS break_even_flag
FROM positions() LEFT JOIN funds USING (fund_id)
QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY valuation_date DESC NULLS LAST, nav_id DESC) = 1
ORDER BY fund_id
