SELECT cashflow_id, cashflow_ref, fund_id, date_key AS date_id, COLUMNS('(notice|due)_date_key') AS '\1_date_id',
    COLUMNS('^asset_'), date_of(date_key) AS cashflow_date, date_of(notice_date_key) AS notice_date,
    date_of(due_date_key) AS due_date, COLUMNS('type|category|amount|currency|rate'),
    -least(amount, 0) AS paid_in_amount, greatest(amount, 0) AS distribution_amount,
    -least(amount_chf, 0) AS paid_in_amount_chf, greatest(amount_chf, 0) AS distribution_amount_chf,
    COLUMNS('(amount.*)') AS 'signed_\1', quarter_label AS quarter, status, batch_id
FROM cashflows
