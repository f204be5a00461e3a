SELECT nav_id, fund_id, fund_code, valuation_date_key, valuation_date, COLUMNS('^quarter_'),
    nav_amount, unfunded_commitment, currency, COLUMNS('_chf$'), valuation_status
FROM navs()
