SELECT COLUMNS('^(cashflow|fund|asset)_(id|ref|code)$'), date_key AS cashflow_date_key,
    date_of(date_key) AS cashflow_date, notice_date_key, date_of(notice_date_key) AS notice_date,
    due_date_key, date_of(due_date_key) AS due_date, COLUMNS('type|category|amount|currency|rate'),
    quarter_label AS quarter, status, batch_id
FROM cashflows
