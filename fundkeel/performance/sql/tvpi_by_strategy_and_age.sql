-- The values whose quartiles approx_tvpi_benchmarks estimates.
SELECT strategy, year(valuation_date) - vintage_year AS age_years,
    list((nav_amount_chf + returned_chf) / paid_chf) AS multiples
FROM positions() JOIN funds USING (fund_id)
WHERE is_current AND paid_chf > 0
GROUP BY ALL
