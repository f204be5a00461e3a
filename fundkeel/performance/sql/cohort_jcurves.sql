WITH members AS (
    SELECT fund_id, strategy, vintage_year, date_of(first_close_date_key) AS born,
        sum(fund_size_chf_final_close) OVER (PARTITION BY strategy, vintage_year) AS cohort_size
    FROM funds WHERE born IS NOT NULL
)
SELECT strategy, vintage_year, quarter_of(paid_on) - quarter_of(born) AS age_quarter,
    count(DISTINCT fund_id) AS active_funds, sum(amount_chf) AS net_cashflow_chf,
    sum(net_cashflow_chf) OVER (PARTITION BY strategy, vintage_year ORDER BY age_quarter) AS cumulative_net_chf,
    cumulative_net_chf / nullif(cohort_size, 0) AS share_of_cohort_size
FROM dated_flows() JOIN members USING (fund_id)
GROUP BY strategy, vintage_year, age_quarter, cohort_size
