-- The rows of capital_call_forecast without the forecast.
SELECT fund_id, sum_paid(if(year(paid_on) = 2024, amount_chf, 0)) / size AS previous_share,
    sum_paid(if(year(paid_on) = 2025, amount_chf, 0)) / size AS actual_share
FROM (SELECT fund_id, fund_size_chf_final_close AS size FROM funds WHERE vintage_year <= 2024 AND size > 0)
LEFT JOIN dated_flows() USING (fund_id)
GROUP BY fund_id, size
