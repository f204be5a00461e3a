WITH tested AS (
    SELECT DISTINCT cashflow_id, fund_id, date_of(date_key) AS cashflow_date, cashflow_type, amount, currency,
        amount_chf,
        (amount < 0 AND upper(trim(cashflow_type, ' ')) = 'DISTRIBUTION')
            OR (amount > 0 AND upper(trim(cashflow_type, ' ')) IN ('CALL', 'FEE', 'EXPENSE')) AS SIGN_AGAINST_TYPE,
        least(amount, amount_chf) < 0 AND greatest(amount, amount_chf) > 0 AS CHF_SIGN_DIFFERS,
        upper(trim(currency, ' ')) <> upper(trim(base_currency, ' ')) AS NOT_FUND_CURRENCY,
        cashflow_date < date_of(first_close_date_key) AS BEFORE_FIRST_CLOSE
    FROM cashflows LEFT JOIN funds USING (fund_id)
)
SELECT * EXCLUDE (holds)
FROM (UNPIVOT tested ON COLUMNS('^[A-Z_]+$') INTO NAME finding VALUE holds)
WHERE holds
