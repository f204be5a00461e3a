SELECT * EXCLUDE (valuation_status, paid, returned), nav_amount_chf + returned AS total_value_chf,
    six_places(returned, paid) AS dpi, six_places(nav_amount_chf, paid) AS rvpi,
    six_places(total_value_chf, paid) AS tvpi, if(paid = 0, NULL, total_value_chf - paid) AS value_creation_chf,
    paid > 0 AND total_value_chf >= paid AS break_even_flag,
    six_places(paid, fund_size_chf_final_close) AS paid_in_pct_of_fund_size_chf,
    six_places(nav_amount_chf, fund_size_chf_final_close) AS nav_pct_of_fund_size_chf, valuation_status
FROM (SELECT *, cumulative_paid_in_chf AS paid, cumulative_distributions_chf AS returned FROM dated_positions())
