WITH sent AS (
    SELECT DISTINCT *, upper(trim(from_currency, ' ')) AS code, date_of(date_key) AS rate_date
    FROM fx_rates WHERE upper(trim(to_currency, ' ')) = 'CHF'
), steps AS (
    SELECT code, rate_date, rate_date - lag(rate_date) OVER days AS gap,
        abs(fx_rate / lag(fx_rate) OVER days - 1) AS jump,
        (SELECT count(*) FROM sent s WHERE (s.code, s.rate_date) = (r.code, r.rate_date) AND s.fx_rate > 0) AS versions
    FROM chf_rates() r
    WINDOW days AS (PARTITION BY code ORDER BY rate_date)
)
SELECT code AS currency, year(rate_date) AS calendar_year,
    count(DISTINCT rate_date) FILTER (versions > 0) AS quoted_days,
    count(DISTINCT rate_date) FILTER (versions > 1) AS corrected_days,
    count(*) FILTER (rate_date IS NULL OR fx_rate <= 0) AS unusable_rows,
    count(*) FILTER (fx_rate > 0 AND abs(fx_rate::DOUBLE * inverse_rate - 1) > 0.0001) AS wrong_inverse_rows,
    max(gap) AS longest_gap_days, max(jump) AS largest_move
FROM sent LEFT JOIN steps USING (code, rate_date)
GROUP BY ALL
