WITH RECURSIVE closings AS (
    SELECT fund_id, strategy, vintage_year, year(valuation_date)::INT AS calendar_year,
        greatest(nav_amount_chf, 0) AS nav, greatest(unfunded_commitment_chf, 0) AS unfunded
    FROM navs() JOIN funds USING (fund_id) WHERE year(valuation_date) <= 2025
    QUALIFY row_number() OVER (PARTITION BY fund_id, calendar_year ORDER BY valuation_date DESC, nav_id DESC) = 1
), yearly_flows AS (
    SELECT fund_id, year(paid_on) AS calendar_year, sum_paid(amount_chf) AS called, sum_returned(amount_chf) AS returned
    FROM dated_flows() GROUP BY ALL
), rates AS (
    SELECT c.strategy, c.calendar_year - c.vintage_year AS age,
        coalesce(sum(called), 0) AS calls, coalesce(sum(returned), 0) AS distributions,
        least(coalesce(calls / nullif(sum(o.unfunded), 0), 0), 1) AS pace,
        (sum(c.nav) + distributions) / nullif(sum(o.nav) + calls, 0) AS growth,
        distributions / nullif(sum(c.nav) + distributions, 0) AS payout
    FROM closings c
    JOIN closings o ON o.fund_id = c.fund_id AND o.calendar_year = c.calendar_year - 1
    LEFT JOIN yearly_flows f ON f.fund_id = c.fund_id AND f.calendar_year = c.calendar_year
    GROUP BY c.strategy, age
), rolled (fund_id, strategy, vintage_year, calendar_year, calls_chf, distributions_chf, nav_chf, unfunded_chf) AS (
    SELECT fund_id, strategy, vintage_year, calendar_year, 0::DOUBLE, 0::DOUBLE, nav::DOUBLE, unfunded::DOUBLE
    FROM closings WHERE calendar_year = 2025
    UNION ALL
    SELECT fund_id, strategy, vintage_year, calendar_year + 1,
        called, grown * paid_out, grown * (1 - paid_out), unfunded_chf - called
    FROM (
        SELECT p.*, coalesce(pace, 0) * unfunded_chf AS called, coalesce(growth, 1) * (nav_chf + called) AS grown,
            coalesce(payout, 0) AS paid_out
        FROM rolled p LEFT JOIN rates r ON r.strategy = p.strategy AND r.age = p.calendar_year + 1 - p.vintage_year
        WHERE calendar_year < 2030
    )
)
SELECT * EXCLUDE (strategy, vintage_year) FROM rolled WHERE calendar_year > 2025
