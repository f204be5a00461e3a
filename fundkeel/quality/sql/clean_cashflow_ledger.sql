WITH flows AS (
    SELECT *, count(*) AS source_rows, coalesce(upper(trim(status, ' ')) = 'REVERSAL', false) AS is_reversal
    FROM cashflows GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fund_id, asset_id, cashflow_type, amount, is_reversal
                                 ORDER BY cashflow_id) AS place
    FROM flows
), days AS (SELECT date_of(date_key) AS calendar_day FROM date_dim)
SELECT f.cashflow_id, f.fund_id, f.source_rows, coalesce(date_of(f.date_key), calendar_day) AS cashflow_date,
    date_of(f.date_key) IS NULL AND calendar_day IS NOT NULL AS date_repaired,
    f.amount, f.amount_chf, p.cashflow_id AS paired_cashflow_id,
    CASE WHEN p.cashflow_id IS NOT NULL THEN 'CANCELLED' WHEN f.is_reversal THEN 'UNMATCHED_REVERSAL'
         WHEN cashflow_date IS NULL THEN 'UNDATED' ELSE 'KEPT' END AS outcome
FROM ranked f
LEFT JOIN days ON calendar_day - DATE '1899-12-30' = f.date_serial
LEFT JOIN ranked p ON p.fund_id = f.fund_id AND p.asset_id IS NOT DISTINCT FROM f.asset_id
    AND p.cashflow_type = f.cashflow_type AND p.amount = -f.amount AND p.amount <> 0
    AND p.is_reversal <> f.is_reversal AND p.place = f.place
