-- The valuations that valuation_anomaly_scores covers.
SELECT 'fund' AS entity_type, nav_id AS valuation_id FROM navs() WHERE is_current
UNION ALL
SELECT 'asset', max(asset_snapshot_id) FROM asset_values() GROUP BY asset_id, valuation_date
