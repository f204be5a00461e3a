WITH shares AS (
    SELECT fund_id, investor_id, sum(commitment_amount_chf) AS stake,
        stake / sum(stake) OVER (PARTITION BY fund_id) AS part,
        row_number() OVER (PARTITION BY fund_id ORDER BY stake DESC, investor_id) AS place
    FROM commitments GROUP BY fund_id, investor_id HAVING stake > 0
)
SELECT fund_id, count(*) AS investor_count, sum(stake) AS committed_chf,
    arg_min(investor_id, place) AS largest_investor_id, max(part) AS largest_share,
    sum(part) FILTER (place <= 5) AS top_five_share, sum(part * part) AS hhi
FROM shares
GROUP BY fund_id
