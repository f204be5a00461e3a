-- The values whose quantiles approx_call_size_quantiles estimates.
SELECT investor_type, year(paid_on) AS calendar_year, list(-amount_chf) AS sizes
FROM dated_pieces() LEFT JOIN investors USING (investor_id)
WHERE amount_chf < 0
GROUP BY ALL
