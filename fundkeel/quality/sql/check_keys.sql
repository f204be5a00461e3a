WITH repeats(table_name, key_kind, counts) AS (
    SELECT 'funds', 'id', list(n) FROM (SELECT count(*) AS n FROM funds GROUP BY fund_id)
    UNION ALL SELECT 'investors', 'id', list(n) FROM (SELECT count(*) AS n FROM investors GROUP BY investor_id)
    UNION ALL SELECT 'commitments', 'id', list(n) FROM (SELECT count(*) AS n FROM commitments GROUP BY commitment_id)
    UNION ALL SELECT 'cashflows', 'id', list(n) FROM (SELECT count(*) AS n FROM cashflows GROUP BY cashflow_id)
    UNION ALL SELECT 'fund_navs', 'id', list(n) FROM (SELECT count(*) AS n FROM fund_navs GROUP BY nav_id)
    UNION ALL SELECT 'date_dim', 'id', list(n) FROM (SELECT count(*) AS n FROM date_dim GROUP BY date_key)
    UNION ALL SELECT 'asset_master', 'id', list(n) FROM (SELECT count(*) AS n FROM asset_master GROUP BY asset_id)
    UNION ALL SELECT 'fx_rates', 'id', list(n) FROM (SELECT count(*) AS n FROM fx_rates GROUP BY fx_rate_id)
    UNION ALL SELECT 'asset_snapshots', 'id', list(n)
        FROM (SELECT count(*) AS n FROM asset_snapshots GROUP BY asset_snapshot_id)
    UNION ALL SELECT 'investor_cashflows', 'id', list(n)
        FROM (SELECT count(*) AS n FROM investor_cashflows GROUP BY investor_cashflow_id)
    UNION ALL SELECT 'commitments', 'grain', list(n)
        FROM (SELECT count(*) AS n FROM commitments GROUP BY fund_id, investor_id, commitment_date_key)
    UNION ALL SELECT 'fund_navs', 'grain', list(n)
        FROM (SELECT count(*) AS n FROM fund_navs GROUP BY fund_id, valuation_date_key)
    UNION ALL SELECT 'asset_snapshots', 'grain', list(n)
        FROM (SELECT count(*) AS n FROM asset_snapshots GROUP BY asset_id, valuation_date_key)
    UNION ALL SELECT 'fx_rates', 'grain', list(n)
        FROM (SELECT count(*) AS n FROM fx_rates GROUP BY date_key, from_currency, to_currency)
    UNION ALL SELECT 'investor_cashflows', 'grain', list(n)
        FROM (SELECT count(*) AS n FROM investor_cashflows GROUP BY cashflow_id, investor_id)
)
SELECT table_name, key_kind, coalesce(list_sum(counts), 0)::BIGINT AS row_count,
    coalesce(len(counts), 0) AS distinct_keys, coalesce(len([n FOR n IN counts IF n > 1]), 0) AS repeated_keys,
    coalesce(list_max(counts), 0) AS max_rows_per_key, max_rows_per_key <= 1 AS passed
FROM repeats
