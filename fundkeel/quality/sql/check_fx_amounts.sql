WITH bookings(table_name, row_id, column_name, booked_chf, native, rate) AS (
    SELECT 'cashflows', cashflow_id, 'amount_chf', amount_chf, amount, fx_rate_to_chf FROM cashflows
    UNION SELECT 'investor_cashflows', investor_cashflow_id, 'amount_chf', amount_chf, amount, fx_rate_to_chf
        FROM investor_cashflows
    UNION SELECT 'commitments', commitment_id, 'commitment_amount_chf', commitment_amount_chf, commitment_amount,
        fx_rate_to_chf FROM commitments
    UNION SELECT 'fund_navs', nav_id, 'nav_amount_chf', nav_amount_chf, nav_amount, fx_rate_to_chf FROM fund_navs
    UNION SELECT 'fund_navs', nav_id, 'unfunded_commitment_chf', unfunded_commitment_chf, unfunded_commitment,
        fx_rate_to_chf FROM fund_navs
    UNION SELECT 'asset_snapshots', asset_snapshot_id, 'fair_value_chf', fair_value_chf, fair_value, fx_rate_to_chf
        FROM asset_snapshots
    UNION SELECT 'asset_master', asset_id, 'entry_cost_chf', entry_cost_chf, entry_cost, entry_fx_rate_to_chf
        FROM asset_master
    UNION SELECT 'funds', fund_id, 'fund_size_chf_final_close', fund_size_chf_final_close, fund_size,
        fund_size_fx_rate_to_chf FROM funds
)
SELECT * EXCLUDE (native, rate), native * rate AS expected_chf, booked_chf - expected_chf AS gap_chf
FROM bookings
WHERE abs(gap_chf) > 0.5
