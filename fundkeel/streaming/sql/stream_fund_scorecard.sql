WITH totals AS (
    SELECT fund_id, valuation_date, nav_amount_chf,
        sum_paid(if(paid_on <= valuation_date, amount_chf, 0)) AS paid_in_chf,
        sum_returned(if(paid_on <= valuation_date, amount_chf, 0)) AS distributions_chf,
        count(*) FILTER (paid_on > valuation_date) AS later,
        coalesce(sum(amount_chf) FILTER (paid_on > valuation_date), 0) AS since
    FROM navs() LEFT JOIN (SELECT DISTINCT * FROM dated_flows()) USING (fund_id)
    WHERE is_latest GROUP BY ALL
)
SELECT * EXCLUDE (later, since), six_places(distributions_chf, paid_in_chf) AS dpi,
    six_places(nav_amount_chf, paid_in_chf) AS rvpi,
    six_places(nav_amount_chf + distributions_chf, paid_in_chf) AS tvpi,
    later AS later_flows, nav_amount_chf - since AS adjusted_nav_chf
FROM totals
