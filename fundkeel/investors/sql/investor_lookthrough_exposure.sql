WITH held AS (
    SELECT asset_id, fund_id, fair_value_chf FROM asset_values()
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY valuation_date DESC, asset_snapshot_id DESC) = 1
        AND fair_value_chf > 0
)
SELECT investor_id, sector, country, count(*) AS asset_count,
    sum(fair_value_chf * (stake / all_stakes)) AS exposure_chf,
    exposure_chf / sum(exposure_chf) OVER (PARTITION BY investor_id) AS portfolio_share
FROM held JOIN stakes() USING (fund_id) LEFT JOIN asset_master USING (asset_id)
GROUP BY investor_id, sector, country
