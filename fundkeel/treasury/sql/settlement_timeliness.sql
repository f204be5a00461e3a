WITH flows AS (
    SELECT *, date_of(due_date_key) - date_of(notice_date_key) AS notice, paid_on - date_of(due_date_key) AS late
    FROM dated_flows() WHERE notice IS NOT NULL
)
SELECT fund_id, cashflow_type, count(*) AS flow_rows, count(*) FILTER (late > 0) AS late_rows,
    count(*) FILTER (notice < 0) AS notice_after_due_rows, median(notice) AS median_notice_days,
    coalesce(max(late) FILTER (late > 0), 0) AS max_days_late,
    coalesce(sum(abs(amount_chf)) FILTER (late > 0), 0) AS late_amount_chf
FROM flows
GROUP BY ALL
