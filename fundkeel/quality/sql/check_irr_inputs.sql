SELECT nav_id, fund_id, valuation_date, count(*) FILTER (NOT is_flow) AS terminal_rows,
    count(*) FILTER (is_flow) AS flow_rows, min(irr_event_date) FILTER (is_flow) AS first_flow_date,
    max(irr_event_date) FILTER (is_flow) AS last_flow_date, sum(irr_cashflow_amount_chf) AS series_total_chf,
    min(irr_cashflow_amount_chf) < 0 AND max(irr_cashflow_amount_chf) > 0 AS has_both_signs
FROM (SELECT *, irr_row_type = 'ACTUAL_CASHFLOW' AS is_flow FROM irr_rows())
GROUP BY ALL
