WITH totals AS (
    SELECT strategy, investor_id, count(DISTINCT fund_id) AS fund_count, sum(commitment_amount_chf) AS committed_chf
    FROM commitments JOIN funds USING (fund_id) GROUP BY ALL HAVING committed_chf > 0
)
SELECT strategy, row_number() OVER (PARTITION BY strategy ORDER BY committed_chf DESC, investor_id) AS investor_rank,
    investor_id, investor_name, investor_type, fund_count, committed_chf,
    committed_chf / sum(committed_chf) OVER (PARTITION BY strategy) AS share_of_strategy
FROM totals LEFT JOIN investors USING (investor_id)
QUALIFY investor_rank <= 10
