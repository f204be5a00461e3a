WITH usd AS (
    SELECT * FROM chf_rates() WHERE code = 'USD'
), flows AS (
    SELECT fund_id, paid_on, at_rate(amount_chf, fx_rate) AS dollars
    FROM dated_flows() ASOF JOIN usd ON paid_on >= rate_date
), valuations AS (
    SELECT nav_id, fund_id, valuation_date, at_rate(nav_amount_chf, fx_rate) AS nav_usd
    FROM navs() ASOF LEFT JOIN usd ON valuation_date >= rate_date WHERE valuation_date IS NOT NULL
), totals AS (
    SELECT v.*, sum_paid(dollars) AS paid_in_usd, sum_returned(dollars) AS distributions_usd
    FROM valuations v LEFT JOIN flows f ON f.fund_id = v.fund_id AND paid_on <= valuation_date GROUP BY ALL
)
SELECT *, six_places(nav_usd + distributions_usd, paid_in_usd) AS tvpi_usd FROM totals
