SELECT COLUMNS('_(id|ref)$'), date_key AS date_id, date_of(date_key) AS cashflow_date,
    COLUMNS(lambda name: NOT regexp_matches(name, '_(id|ref|code|serial|key)$')),
    -least(amount, 0) AS paid_in_amount, greatest(amount, 0) AS distribution_amount,
    -least(amount_chf, 0) AS paid_in_amount_chf, greatest(amount_chf, 0) AS distribution_amount_chf
FROM investor_cashflows
