SELECT full_date, upper(trim(currency, ' ')) AS currency, count(*) AS open_calls,
    count(DISTINCT fund_id) AS calling_funds, -sum(amount) AS open_amount,
    coalesce(-sum(amount) FILTER (due < full_date), 0) AS overdue_amount
FROM (SELECT *, date_of(notice_date_key) AS noticed, date_of(due_date_key) AS due FROM dated_flows() WHERE amount < 0)
JOIN (SELECT date_of(date_key) AS full_date FROM date_dim) ON noticed <= full_date AND full_date < paid_on
GROUP BY 1, 2
