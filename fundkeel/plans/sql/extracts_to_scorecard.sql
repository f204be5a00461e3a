WITH landed AS MATERIALIZED (
    SELECT source_table, fields AS f FROM judged_lines() WHERE is_newest AND reason IS NULL
), valuations AS MATERIALIZED (
    SELECT f[1]::BIGINT AS nav_id, f[2]::BIGINT AS fund_id, f[5]::BIGINT AS day_key,
        f[10]::DECIMAL(19, 2) AS nav_amount_chf
    FROM landed WHERE source_table = 'fund_navs'
), flows AS MATERIALIZED (
    SELECT f[3]::BIGINT AS fund_id, f[8]::BIGINT AS day_key, f[18]::DECIMAL(19, 2) AS amount_chf
    FROM landed WHERE source_table = 'cashflows'
), names AS MATERIALIZED (
    SELECT f[1]::BIGINT AS fund_id, min(f[3]) AS fund_name FROM landed WHERE source_table = 'funds' GROUP BY ALL
), latest AS (
    SELECT * FROM valuations WHERE date_of(day_key) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY day_key DESC, nav_id DESC, nav_amount_chf DESC) = 1
), totals AS (
    SELECT v.fund_id, v.day_key, nav_amount_chf, sum_paid(amount_chf) AS paid, sum_returned(amount_chf) AS returned
    FROM latest v LEFT JOIN flows c ON c.fund_id = v.fund_id AND c.day_key <= v.day_key GROUP BY ALL
)
SELECT fund_id, fund_name, date_of(day_key) AS valuation_date, nav_amount_chf, paid AS cumulative_paid_in_chf,
    returned AS cumulative_distributions_chf, six_places(returned, paid) AS dpi,
    six_places(nav_amount_chf, paid) AS rvpi, six_places(nav_amount_chf + returned, paid) AS tvpi,
    (paid > 0 AND nav_amount_chf + returned >= paid)::INT AS break_even_flag
FROM totals LEFT JOIN names USING (fund_id)
