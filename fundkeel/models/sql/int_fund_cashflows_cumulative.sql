SELECT fund_id, fund_name, vintage_year, cashflow_date, net AS net_cashflow_amount,
    sum(net) OVER (PARTITION BY fund_id ORDER BY cashflow_date NULLS FIRST) AS cumulative_net_cashflow
FROM (SELECT fund_id, date_of(date_key) AS cashflow_date, sum(amount) AS net FROM cashflows GROUP BY ALL)
LEFT JOIN funds USING (fund_id)
