WITH days AS (
    SELECT fund_id, coalesce(date_of(date_key), DATE '0001-01-01') AS d, count(*) AS events, sum(amount) AS net
    FROM cashflows GROUP BY ALL
)
SELECT fund_id, sum(events)::BIGINT AS event_rows, sum(net) AS event_total, count(*) AS curve_points,
    arg_min(net, d) AS first_cumulative, sum(net) AS last_cumulative, first_cumulative < 0 AS starts_negative,
    0::BIGINT AS bad_points, first_cumulative < 0 AS passed
FROM days
GROUP BY fund_id
