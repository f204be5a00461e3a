SELECT asset_snapshot_id, s.asset_id, valuation_date, cumulative_invested AS reported_invested,
    sum_paid(amount) AS ledger_invested, cumulative_proceeds AS reported_proceeds,
    sum_returned(amount) AS ledger_proceeds
FROM asset_values() s
LEFT JOIN (SELECT DISTINCT * FROM dated_flows()) c ON c.asset_id = s.asset_id AND paid_on <= valuation_date
GROUP BY asset_snapshot_id, s.asset_id, valuation_date, cumulative_invested, cumulative_proceeds
HAVING reported_invested <> ledger_invested OR reported_proceeds <> ledger_proceeds
