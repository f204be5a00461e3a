WITH observations AS (
    SELECT strategy, fund_id, (valuation_date - date_of(first_close_date_key)) / 365 AS t,
        unfunded_commitment / fund_size AS undrawn
    FROM navs() JOIN funds USING (fund_id)
    WHERE is_current AND fund_size > 0 AND unfunded_commitment > 0 AND t BETWEEN 0 AND investment_period_years
)
SELECT strategy, count(*) AS observations, count(DISTINCT fund_id) AS fund_count,
    if(count(DISTINCT t) > 1, regr_intercept(ln(undrawn), t), NULL) AS intercept,
    if(count(DISTINCT t) > 1, -regr_slope(ln(undrawn), t), NULL) AS yearly_drawdown,
    CASE WHEN yearly_drawdown > 0.000001 THEN ln(2) / yearly_drawdown END AS half_life_years
FROM observations
GROUP BY strategy
