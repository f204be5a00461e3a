WITH promised AS (
    SELECT fund_id, investor_id, sum(commitment_amount) AS committed FROM commitments GROUP BY ALL
), held AS (
    SELECT fund_id, investor_id, greatest(coalesce(any_value(committed), 0), 0) AS stake,
        sum_paid(amount) AS paid_in, sum_returned(amount) AS distributions
    FROM (SELECT * FROM promised FULL JOIN (SELECT DISTINCT * FROM investor_cashflows) USING (fund_id, investor_id))
    GROUP BY fund_id, investor_id
)
SELECT *, paid_in - pro_rata(sum(paid_in) OVER fund, stake, sum(stake) OVER fund) AS excess_paid_in,
    distributions - pro_rata(sum(distributions) OVER fund, stake, sum(stake) OVER fund) AS excess_distributions
FROM held
WINDOW fund AS (PARTITION BY fund_id)
