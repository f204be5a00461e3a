WITH periods AS (
    SELECT fund_id, valuation_date, lag(valuation_date) OVER fund AS previous_date,
        coalesce(lag(nav_amount_chf) OVER fund, 0) AS opening, nav_amount_chf AS closing,
        coalesce(round(lag(nav_amount) OVER fund * (fx_rate_to_chf - lag(fx_rate_to_chf) OVER fund), 2), 0) AS revalued
    FROM navs() WHERE is_current
    WINDOW fund AS (PARTITION BY fund_id ORDER BY valuation_date)
)
SELECT p.fund_id, valuation_date, previous_date, opening AS opening_nav_chf, sum_paid(amount_chf) AS paid_in_chf,
    sum_returned(amount_chf) AS distributions_chf, revalued AS currency_effect_chf,
    closing - revalued - opening + coalesce(sum(amount_chf), 0) AS gain_chf, closing AS closing_nav_chf
FROM periods p
LEFT JOIN dated_flows() c
    ON c.fund_id = p.fund_id AND paid_on <= valuation_date AND paid_on > coalesce(previous_date, DATE '0001-01-01')
GROUP BY p.fund_id, valuation_date, previous_date, opening, closing, revalued
