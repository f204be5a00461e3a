WITH holdings AS (
    SELECT nav_id, s.investor_id, n.fund_id, valuation_date,
        pro_rata(nav_amount_chf, stake, all_stakes) AS nav_share_chf,
        sum_paid(amount_chf) AS paid_in_chf, sum_returned(amount_chf) AS distributions_chf
    FROM navs() n
    JOIN stakes() s ON s.fund_id = n.fund_id
    LEFT JOIN investor_cashflows p
        ON p.fund_id = s.fund_id AND p.investor_id = s.investor_id AND date_key <= valuation_date_key
    GROUP BY ALL
)
SELECT *, six_places(distributions_chf, paid_in_chf) AS dpi, six_places(nav_share_chf, paid_in_chf) AS rvpi,
    six_places(nav_share_chf + distributions_chf, paid_in_chf) AS tvpi
FROM holdings
