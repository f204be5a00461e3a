WITH calls AS (
    SELECT investor_id, fund_id, paid_on, -sum(amount) OVER (PARTITION BY investor_id, fund_id ORDER BY paid_on) AS paid
    FROM (SELECT DISTINCT * FROM dated_pieces() WHERE amount < 0)
), promises AS (
    SELECT investor_id, fund_id, sum(commitment_amount) AS promised FROM commitments GROUP BY ALL
)
SELECT investor_id, fund_id, coalesce(promised, 0) AS committed_amount, max(paid) AS paid_in_amount,
    paid_in_amount - committed_amount AS excess_amount, min(paid_on) AS breach_date
FROM calls LEFT JOIN promises USING (investor_id, fund_id)
WHERE paid > coalesce(promised, 0)
GROUP BY investor_id, fund_id, promised
