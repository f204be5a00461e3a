SELECT asset_id, s.fund_id, asset_name, valuation_date, asset_status,
    six_places(cumulative_proceeds + fair_value, cumulative_invested) AS gross_moic,
    six_places(cumulative_proceeds_chf + fair_value_chf, cumulative_invested_chf) AS gross_moic_chf,
    six_places(cumulative_proceeds, cumulative_invested) AS realized_moic,
    gross_moic - gross_moic_target AS gap_to_target
FROM asset_values() s LEFT JOIN asset_master USING (asset_id)
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY valuation_date DESC, asset_snapshot_id DESC) = 1
