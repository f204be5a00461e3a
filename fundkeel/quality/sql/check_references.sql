WITH pointers AS (
    SELECT 'commitments' AS table_name, fund_id, investor_id, commitment_date_key FROM commitments
    UNION ALL BY NAME SELECT 'cashflows' AS table_name, fund_id, asset_id, COLUMNS('date_key') FROM cashflows
    UNION ALL BY NAME SELECT 'fund_navs' AS table_name, fund_id, valuation_date_key FROM fund_navs
    UNION ALL BY NAME SELECT 'asset_master' AS table_name, fund_id FROM asset_master
    UNION ALL BY NAME SELECT 'asset_snapshots' AS table_name, fund_id, asset_id FROM asset_snapshots
    UNION ALL BY NAME
    SELECT 'investor_cashflows' AS table_name, fund_id, investor_id, cashflow_id, date_key FROM investor_cashflows
), parents(parent_table, missing_value) AS (
    SELECT 'funds', fund_id FROM funds
    UNION SELECT 'investors', investor_id FROM investors
    UNION SELECT 'asset_master', asset_id FROM asset_master
    UNION SELECT 'cashflows', cashflow_id FROM cashflows
    UNION SELECT 'date_dim', date_key FROM date_dim
), uses AS (
    SELECT *, CASE column_name WHEN 'fund_id' THEN 'funds' WHEN 'investor_id' THEN 'investors'
        WHEN 'asset_id' THEN 'asset_master' WHEN 'cashflow_id' THEN 'cashflows' ELSE 'date_dim' END AS parent_table
    FROM (UNPIVOT pointers ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE missing_value)
)
SELECT table_name, column_name, missing_value, parent_table, count(*) AS row_count
FROM uses ANTI JOIN parents USING (parent_table, missing_value)
GROUP BY ALL
