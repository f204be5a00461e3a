WITH numbered AS (
    SELECT *, quarter_of(valuation_date) AS q, q - min(q) OVER (PARTITION BY fund_id) + 1 AS expected,
        row_number() OVER (PARTITION BY fund_id, q ORDER BY valuation_date DESC, nav_id DESC) = 1 AS represents
    FROM navs()
)
SELECT fund_id, count(*) AS nav_rows, count(*) - count(q) AS unreal_rows, count(DISTINCT q) AS reported_quarters,
    count(q) - reported_quarters AS surplus_rows,
    coalesce(max(q) - min(q) + 1 - reported_quarters, 0) AS missing_quarters,
    count(q) FILTER (represents AND quarter_sequence IS DISTINCT FROM expected) AS wrong_sequence_rows,
    greatest(unreal_rows, surplus_rows, missing_quarters, wrong_sequence_rows) = 0 AS passed
FROM numbered
GROUP BY fund_id
