SELECT * FROM (VALUES
    ('stg_funds', 'staging', 'view', (SELECT count(*) FROM funds)),
    ('stg_cashflows', 'staging', 'view', (SELECT count(*) FROM cashflows)),
    ('stg_nav', 'staging', 'view', (SELECT count(*) FROM fund_navs)),
    ('int_fund_cashflows', 'intermediate', 'view', (SELECT count(*) FROM cashflows)),
    ('int_fund_cashflows_cumulative', 'intermediate', 'view',
        (SELECT count(*) FROM (SELECT DISTINCT fund_id, date_of(date_key) FROM cashflows))),
    ('int_fund_performance_snapshots', 'intermediate', 'view', (SELECT count(*) FROM fund_navs)),
    ('int_fund_irr_inputs', 'intermediate', 'view', (SELECT count(*) FROM irr_rows())),
    ('dim_fund', 'mart', 'table', (SELECT count(*) FROM funds)),
    ('dim_date', 'mart', 'table', (SELECT count(*) FROM date_dim)),
    ('dim_investor', 'mart', 'table', (SELECT count(*) FROM investors)),
    ('fact_cashflows', 'mart', 'table', (SELECT count(*) FROM cashflows)),
    ('fact_nav', 'mart', 'table', (SELECT count(*) FROM fund_navs)),
    ('fact_commitments', 'mart', 'table', (SELECT count(*) FROM commitments)),
    ('mart_fund_quarterly_performance', 'mart', 'view', (SELECT count(*) FROM fund_navs))
) models(model_name, layer, materialization, row_count)
