WITH closings AS (
    SELECT fund_id, strategy, date_trunc('quarter', valuation_date)::DATE AS quarter_start, valuation_date,
        nav_amount_chf
    FROM navs() JOIN funds USING (fund_id) WHERE valuation_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fund_id, quarter_start ORDER BY valuation_date DESC, nav_id DESC) = 1
), fund_quarters AS (
    SELECT c.strategy, c.quarter_start, c.nav_amount_chf - o.nav_amount_chf + coalesce(sum(amount_chf), 0) AS gain,
        o.nav_amount_chf AS opening,
        coalesce(sum(amount_chf * (c.valuation_date - paid_on)::INT), 0) / (c.valuation_date - o.valuation_date)
            AS withdrawn
    FROM closings c
    JOIN closings o ON o.fund_id = c.fund_id AND quarter_of(o.quarter_start) + 1 = quarter_of(c.quarter_start)
    LEFT JOIN dated_flows() f ON f.fund_id = c.fund_id AND paid_on > o.valuation_date AND paid_on <= c.valuation_date
    GROUP BY c.fund_id, c.strategy, c.quarter_start, c.nav_amount_chf, o.nav_amount_chf, c.valuation_date,
        o.valuation_date
), pooled AS (
    SELECT if(grouping(strategy) = 1, 'total', 'strategy') AS group_level, strategy, quarter_start,
        count(*) AS fund_count, sum(gain) AS gain_chf,
        CASE WHEN sum(opening) - sum(withdrawn) > 0.01 THEN sum(gain) / (sum(opening) - sum(withdrawn)) END
            AS quarterly_return
    FROM fund_quarters GROUP BY GROUPING SETS ((strategy, quarter_start), (quarter_start))
)
SELECT *, 100 * product(if(quarterly_return > -1, 1 + quarterly_return, 1))
    OVER (PARTITION BY group_level, strategy ORDER BY quarter_start) AS index_level
FROM pooled
