WITH grown AS (
    SELECT n.fund_id, valuation_date, nav_amount, preferred_return_rate,
        CASE WHEN preferred_return_rate > -1
            THEN amount * pow(1 + preferred_return_rate, (valuation_date - paid_on) / 365) END AS worth
    FROM navs() n
    JOIN funds f ON f.fund_id = n.fund_id
    LEFT JOIN dated_flows() c ON c.fund_id = n.fund_id AND paid_on <= valuation_date
    WHERE is_latest
)
SELECT fund_id, valuation_date, nav_amount, preferred_return_rate,
    if(preferred_return_rate > -1, sum_paid(worth), NULL) AS compounded_paid_in,
    if(preferred_return_rate > -1, sum_returned(worth), NULL) AS compounded_distributions,
    (nav_amount + compounded_distributions) / nullif(compounded_paid_in, 0) AS hurdle_cover,
    hurdle_cover >= 1 AS hurdle_met
FROM grown
GROUP BY fund_id, valuation_date, nav_amount, preferred_return_rate
