SELECT coalesce(f.cashflow_id, p.cashflow_id) AS cashflow_id, f.amount AS fund_amount,
    count(p.investor_cashflow_id) AS pieces, count(DISTINCT investor_id) AS investor_count,
    coalesce(sum(p.amount), 0) AS allocated_amount, allocated_amount - fund_amount AS gap,
    CASE WHEN fund_amount IS NULL THEN 'ORPHAN' WHEN pieces = 0 THEN 'UNALLOCATED'
         WHEN 2 * abs(gap) <= pieces THEN 'MATCHED' ELSE 'BROKEN' END AS match_status
FROM (SELECT DISTINCT * FROM cashflows) f
FULL JOIN (SELECT DISTINCT * FROM investor_cashflows) p ON p.cashflow_id = f.cashflow_id
GROUP BY 1, 2
