SELECT DISTINCT cashflow_id, fund_id, date_key AS date_id, date_of(date_key) AS cashflow_date, amount, amount_chf,
    if(cashflow_date IS NULL, 'UNREAL_DATE', 'NO_INVESTORS') AS reason
FROM cashflows f
WHERE NOT EXISTS (
    SELECT 1 FROM commitments c
    WHERE c.fund_id = f.fund_id AND date_of(commitment_date_key) <= date_of(f.date_key)
    GROUP BY investor_id HAVING sum(commitment_amount) > 0
)
