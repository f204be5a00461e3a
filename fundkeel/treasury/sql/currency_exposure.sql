WITH newest AS (
    SELECT code, arg_max(fx_rate, rate_date) AS fx_rate FROM chf_rates() GROUP BY code
), held AS (
    SELECT *, upper(trim(currency, ' ')) AS code FROM navs() WHERE is_latest
)
SELECT code AS currency, if(code = 'CHF', 1, fx_rate) AS rate, count(*) AS fund_count,
    sum(COLUMNS(['nav_amount', 'unfunded_commitment'])), sum(COLUMNS(['nav_amount_chf', 'unfunded_commitment_chf'])),
    sum(round(nav_amount * if(code = 'CHF', 1, fx_rate), 2)) AS market_nav_chf,
    sum(round(unfunded_commitment * if(code = 'CHF', 1, fx_rate), 2)) AS market_unfunded_chf,
    market_nav_chf - sum(nav_amount_chf) AS revaluation_chf
FROM held LEFT JOIN newest USING (code)
GROUP BY code, fx_rate
