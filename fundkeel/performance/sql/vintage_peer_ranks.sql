SELECT fund_id, strategy, vintage_year, tvpi, count(*) OVER peers AS peer_count,
    rank() OVER (PARTITION BY strategy, vintage_year ORDER BY tvpi DESC) AS peer_rank,
    1 + 4 * (peer_rank - 1) // peer_count AS quartile, median(tvpi::DOUBLE) OVER peers AS peer_median_tvpi
FROM positions() JOIN funds USING (fund_id)
WHERE is_latest AND paid_chf > 0
WINDOW peers AS (PARTITION BY strategy, vintage_year)
