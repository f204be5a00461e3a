WITH flows AS (
    SELECT investor_id, paid_on, amount_chf, coalesce(upper(trim(base_currency, ' ')), 'CHF') AS statement_currency
    FROM dated_pieces() LEFT JOIN investors USING (investor_id)
), translated AS (
    SELECT *, at_rate(amount_chf, if(statement_currency = 'CHF', 1, fx_rate)) AS own
    FROM flows ASOF LEFT JOIN chf_rates() ON code = statement_currency AND paid_on >= rate_date
)
SELECT investor_id, year(paid_on) AS calendar_year, statement_currency, count(*) AS flow_rows,
    count(*) - count(own) AS untranslated_rows, sum_paid(own) AS paid_in, sum_returned(own) AS distributions
FROM translated
GROUP BY ALL
