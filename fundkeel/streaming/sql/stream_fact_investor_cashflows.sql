SELECT DISTINCT investor_cashflow_id, cashflow_id, fund_id, investor_id, investor_type, date_key AS date_id,
    date_of(date_key) AS cashflow_date, cashflow_type, amount, amount_chf,
    -least(amount_chf, 0) AS paid_in_amount_chf, greatest(amount_chf, 0) AS distribution_amount_chf
FROM investor_cashflows LEFT JOIN investors USING (investor_id)
