WITH roles AS (
    SELECT fund_id, amount_chf, unnest(['transaction', 'notice', 'due']) AS date_role,
        unnest([date_key, notice_date_key, due_date_key]) AS role_key
    FROM cashflows
)
SELECT date_role, strategy, year_quarter, year_month, count(*) AS flow_rows, sum_paid(amount_chf) AS paid_in_chf,
    sum_returned(amount_chf) AS distributions_chf, sum(amount_chf) AS net_cashflow_chf
FROM roles LEFT JOIN date_dim ON date_key = role_key LEFT JOIN funds USING (fund_id)
GROUP BY ALL
