WITH facts AS (
    SELECT fund_id, commitment_date_key AS date_key, investor_id, commitment_amount_chf FROM commitments
    UNION ALL BY NAME SELECT fund_id, date_key, amount_chf FROM cashflows
    UNION ALL BY NAME SELECT fund_id, valuation_date_key AS date_key, nav_id, nav_amount_chf FROM fund_navs
), placed AS (
    SELECT *, nav_id IS NOT NULL AND row_number() OVER (
        PARTITION BY fund_id, calendar_year, nav_id IS NULL ORDER BY date_key DESC, nav_id DESC
    ) = 1 AS is_closing
    FROM facts JOIN date_dim USING (date_key) LEFT JOIN funds USING (fund_id)
)
SELECT manager, calendar_year, coalesce(sum(commitment_amount_chf), 0) AS committed_chf,
    count(DISTINCT investor_id) AS committing_investors, sum_paid(amount_chf) AS paid_in_chf,
    sum_returned(amount_chf) AS distributions_chf, count(*) FILTER (is_closing) AS valued_funds,
    coalesce(sum(nav_amount_chf) FILTER (is_closing), 0) AS closing_nav_chf
FROM placed
GROUP BY ALL
