SELECT nav_id, fund_id, valuation_date_key AS date_id, valuation_date, COLUMNS('^quarter_'),
    nav_amount, unfunded_commitment, currency, COLUMNS('_chf$'), valuation_status
FROM navs()
