-- The sets whose sizes approx_active_investors estimates.
SELECT strategy, date_trunc('quarter', paid_on)::DATE AS quarter_start, count(*) AS flow_rows,
    list(DISTINCT investor_id) AS investors
FROM dated_pieces() JOIN funds USING (fund_id)
WHERE amount <> 0
GROUP BY ALL
