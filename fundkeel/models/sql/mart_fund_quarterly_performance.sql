SELECT nav_id, p.fund_id, valuation_date_key, valuation_date, quarter_end, quarter_sequence,
    calendar_year, quarter_label, quarter_number, year_quarter, year_month, month_number, month_name,
    f.fund_code, fund_name, vintage_year, strategy, sub_strategy, geography, sector_focus, manager, domicile,
    f.status AS fund_status, base_currency, reporting_currency, fund_size, fund_size_chf_final_close,
    date_of(first_close_date_key) AS first_close_date, date_of(final_close_date_key) AS final_close_date,
    investment_period_years, fund_life_years, currency, nav_amount, unfunded_commitment,
    paid AS cumulative_paid_in, returned AS cumulative_distributions, returned - paid AS cumulative_net_cashflow,
    nav_amount + returned AS total_value, total_value - paid AS value_creation,
    fx_rate_to_chf, nav_amount_chf, unfunded_commitment_chf,
    paid_chf AS cumulative_paid_in_chf, returned_chf AS cumulative_distributions_chf,
    returned_chf - paid_chf AS cumulative_net_cashflow_chf,
    nav_amount_chf + returned_chf AS total_value_chf, total_value_chf - paid_chf AS value_creation_chf,
    six_places(paid, fund_size) AS paid_in_pct_of_fund_size,
    six_places(paid_chf, fund_size_chf_final_close) AS paid_in_pct_of_fund_size_chf,
    six_places(nav_amount, fund_size) AS nav_pct_of_fund_size,
    six_places(nav_amount_chf, fund_size_chf_final_close) AS nav_pct_of_fund_size_chf,
    six_places(unfunded_commitment, fund_size) AS unfunded_pct_of_fund_size,
    six_places(unfunded_commitment_chf, fund_size_chf_final_close) AS unfunded_pct_of_fund_size_chf,
    six_places(total_value, fund_size) AS total_value_pct_of_fund_size,
    six_places(total_value_chf, fund_size_chf_final_close) AS total_value_pct_of_fund_size_chf,
    dpi, rvpi, tvpi, is_even::INT AS break_even_flag, valuation_status
FROM positions() p
LEFT JOIN funds f ON f.fund_id = p.fund_id
LEFT JOIN date_dim ON date_key = valuation_date_key
