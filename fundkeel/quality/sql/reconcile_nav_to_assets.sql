WITH holdings AS (
    SELECT fund_id, valuation_date, count(*) AS n, sum(fair_value_chf) AS held
    FROM (
        SELECT * FROM asset_values()
        QUALIFY asset_snapshot_id = max(asset_snapshot_id) OVER (PARTITION BY asset_id, valuation_date)
    )
    GROUP BY ALL
)
SELECT fund_id, valuation_date, nav_amount_chf, coalesce(n, 0) AS asset_count, coalesce(held, 0) AS fair_value_chf,
    nav_amount_chf - fair_value_chf AS gap_chf, gap_chf / nullif(nav_amount_chf, 0) AS gap_share
FROM (SELECT * FROM navs() WHERE is_current) FULL JOIN holdings USING (fund_id, valuation_date)
