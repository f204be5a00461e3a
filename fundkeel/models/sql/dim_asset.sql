SELECT asset_id, asset_code, fund_id, asset_name, asset_type, investment_type, sector, sub_sector, asset_region,
    country, currency, date_of(entry_date_key) AS entry_date, date_of(exit_date_key) AS exit_date, entry_cost,
    entry_cost_chf, realization_status, gross_moic_target, esg_theme, sponsor_type, false AS is_inferred
FROM asset_master
UNION ALL BY NAME
SELECT asset_id, min(asset_code) AS asset_code, min(fund_id) AS fund_id, true AS is_inferred
FROM (
    SELECT asset_id, asset_code, fund_id FROM cashflows
    UNION ALL SELECT asset_id, asset_code, fund_id FROM asset_snapshots
)
WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM asset_master)
GROUP BY asset_id
