WITH curve AS (
    SELECT DISTINCT fund_id, date_of(date_key) AS d,
        sum(amount) OVER (PARTITION BY fund_id ORDER BY d NULLS FIRST) AS running
    FROM cashflows QUALIFY d IS NOT NULL
), troughs AS (
    SELECT fund_id, d AS trough_date, running AS trough_amount FROM curve
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY running, d) = 1
)
SELECT fund_id, min(d) AS first_flow_date, trough_date, trough_amount,
    min(d) FILTER (trough_amount < 0 AND d > trough_date AND running >= 0) AS recovery_date,
    recovery_date - first_flow_date AS days_to_recovery, arg_max(running, d) AS final_amount
FROM curve JOIN troughs USING (fund_id)
GROUP BY fund_id, trough_date, trough_amount
