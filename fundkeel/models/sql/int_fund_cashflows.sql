SELECT cashflow_id, fund_id, fund_name, vintage_year, date_of(date_key) AS cashflow_date, cashflow_type,
    amount AS signed_amount
FROM cashflows LEFT JOIN funds USING (fund_id)
