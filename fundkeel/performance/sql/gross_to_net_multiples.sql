WITH totals AS (
    SELECT p.fund_id, valuation_date, nav_amount_chf, tvpi,
        coalesce(-sum(amount_chf) FILTER (kind = 'FEE'), 0) AS fees_chf,
        coalesce(-sum(amount_chf) FILTER (kind = 'EXPENSE'), 0) AS expenses_chf,
        sum_paid(if(kind IN ('FEE', 'EXPENSE'), 0, amount_chf)) AS invested,
        sum_returned(if(kind IN ('FEE', 'EXPENSE'), 0, amount_chf)) AS proceeds
    FROM positions() p
    LEFT JOIN (SELECT *, upper(trim(cashflow_type, ' ')) AS kind FROM cashflows) c
        ON c.fund_id = p.fund_id AND date_key <= valuation_date_key
    WHERE is_latest GROUP BY ALL
)
SELECT fund_id, valuation_date, fees_chf, expenses_chf,
    six_places(nav_amount_chf + proceeds, invested) AS gross_multiple, tvpi AS net_tvpi,
    gross_multiple - tvpi AS cost_drag
FROM totals
