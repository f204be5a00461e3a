WITH history AS (
    SELECT fund_id, valuation_date, is_even,
        lag(is_even) OVER (PARTITION BY fund_id ORDER BY valuation_date) AS was_even,
        max(valuation_date) FILTER (NOT is_even) OVER (PARTITION BY fund_id) AS last_short
    FROM positions() WHERE is_current
)
SELECT fund_id, count(*) AS valuations, min(valuation_date) FILTER (is_even) AS first_break_even_date,
    count(*) FILTER (was_even AND NOT is_even) AS relapses,
    min(valuation_date) FILTER (last_short IS NULL OR valuation_date > last_short) AS break_even_since
FROM history
GROUP BY fund_id
