WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY fund_id ORDER BY round_date NULLS LAST, closing_round NULLS LAST)
        AS round_number
    FROM (
        SELECT *, min(date_of(commitment_date_key)) OVER (PARTITION BY fund_id, closing_round) AS round_date
        FROM commitments
    )
), marked AS (
    SELECT *, round_number = min(round_number) OVER (PARTITION BY fund_id, investor_id) AS is_new FROM numbered
)
SELECT fund_id, round_number, closing_round, round_date, count(DISTINCT investor_id) AS investor_count,
    count(DISTINCT investor_id) FILTER (is_new) AS new_investors,
    count(*) FILTER (lower(trim(side_letter_flag, ' ')) IN ('yes', 'y', 'true', '1')) AS side_letters,
    sum(commitment_amount) AS raised_amount,
    sum(raised_amount) OVER (PARTITION BY fund_id ORDER BY round_number) AS cumulative_raised,
    cumulative_raised / nullif(fund_size, 0) AS share_of_fund_size
FROM marked LEFT JOIN funds USING (fund_id)
GROUP BY fund_id, round_number, closing_round, round_date, fund_size
