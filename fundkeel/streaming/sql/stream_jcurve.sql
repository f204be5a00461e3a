SELECT fund_id, date_trunc('month', paid_on)::DATE AS month_start, count(*) AS flow_count,
    sum(amount_chf) AS net_cashflow_chf,
    sum(net_cashflow_chf) OVER (PARTITION BY fund_id ORDER BY month_start) AS cumulative_net_chf
FROM (SELECT DISTINCT * FROM dated_flows())
GROUP BY fund_id, month_start
