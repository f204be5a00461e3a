SELECT fund_id, fund_size, count(commitment_id) AS commitment_rows,
    coalesce(sum(commitment_amount), 0) AS committed_amount, committed_amount - fund_size AS gap,
    CASE WHEN fund_size <> 0 THEN count(*) FILTER (
        abs(commitment_pct_of_fund * fund_size - commitment_amount) > abs(fund_size) * 0.000000001
    ) END AS wrong_share_rows,
    CASE WHEN fund_size IS NULL THEN 'UNKNOWN_FUND' WHEN commitment_rows = 0 THEN 'NO_COMMITMENTS'
         WHEN gap < 0 THEN 'UNDER' WHEN gap > 0 THEN 'OVER' WHEN wrong_share_rows > 0 THEN 'WRONG_SHARE'
         ELSE 'OK' END AS check_status
FROM (SELECT * FROM funds FULL JOIN commitments USING (fund_id))
GROUP BY fund_id, fund_size
