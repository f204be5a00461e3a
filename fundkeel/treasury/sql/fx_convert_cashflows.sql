WITH flows AS (
    SELECT DISTINCT cashflow_id, date_of(date_key) AS cashflow_date, upper(trim(currency, ' ')) AS currency,
        amount, amount_chf
    FROM cashflows
)
SELECT cashflow_id, cashflow_date, currency, amount, if(currency = 'CHF', cashflow_date, r.rate_date) AS rate_date,
    if(currency = 'CHF', 1, fx_rate) AS reference_rate, round(amount * reference_rate, 2) AS converted_chf,
    amount_chf - converted_chf AS difference_chf
FROM flows ASOF LEFT JOIN chf_rates() r ON code = currency AND cashflow_date >= r.rate_date
