WITH carried AS (
    SELECT p.*, strategy, date_of(date_key) AS quarter_end_date
    FROM positions() p
    JOIN funds USING (fund_id)
    JOIN date_dim ON date_key % 10000 IN (331, 630, 930, 1231) AND valuation_date <= date_of(date_key)
    QUALIFY row_number() OVER (PARTITION BY fund_id, date_key ORDER BY valuation_date DESC, nav_id DESC) = 1
), pools AS (
    SELECT strategy, quarter_end_date, count(*) AS fund_count,
        count(*) FILTER (quarter_of(valuation_date) < quarter_of(quarter_end_date)) AS stale_funds,
        sum(nav_amount_chf) AS nav_amount_chf, sum(unfunded_commitment_chf) AS unfunded_commitment_chf,
        sum(paid_chf) AS paid_in_chf, sum(returned_chf) AS distributions_chf
    FROM carried GROUP BY ALL
)
SELECT *, six_places(nav_amount_chf + distributions_chf, paid_in_chf) AS tvpi FROM pools
