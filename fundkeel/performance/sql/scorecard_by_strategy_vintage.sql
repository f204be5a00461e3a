WITH pools AS (
    SELECT ['strategy_vintage', 'strategy', 'vintage', 'total'][grouping(strategy, vintage_year) + 1] AS group_level,
        strategy, vintage_year, count(*) AS fund_count, count(*) FILTER (is_even) AS break_even_funds,
        sum(paid_chf) AS paid_in_chf, sum(returned_chf) AS distributions_chf, sum(nav_amount_chf) AS nav_amount_chf
    FROM positions() JOIN funds USING (fund_id)
    WHERE is_latest
    GROUP BY CUBE (strategy, vintage_year) HAVING count(*) > 0
)
SELECT *, six_places(distributions_chf, paid_in_chf) AS dpi, six_places(nav_amount_chf, paid_in_chf) AS rvpi,
    six_places(nav_amount_chf + distributions_chf, paid_in_chf) AS tvpi
FROM pools
