WITH booked AS (
    SELECT fund_id, year(paid_on) AS calendar_year, -sum(amount) AS booked_fees
    FROM dated_flows() WHERE upper(trim(cashflow_type, ' ')) = 'FEE' GROUP BY ALL
), days AS (
    SELECT *, unnest(generate_series(make_date(calendar_year, 1, 1), make_date(calendar_year, 12, 31), INTERVAL 1 DAY))
        ::DATE - date_of(first_close_date_key) AS age
    FROM booked JOIN funds USING (fund_id) WHERE date_of(first_close_date_key) IS NOT NULL
), accrued AS (
    SELECT fund_id, calendar_year, booked_fees, fund_size,
        sum(CASE WHEN age < 0 OR age >= 365 * fund_life_years::BIGINT THEN 0
                 WHEN age < 365 * investment_period_years::BIGINT THEN mgmt_fee_rate_ip
                 ELSE mgmt_fee_rate_post_ip END) AS rate_days
    FROM days GROUP BY ALL
)
SELECT fund_id, calendar_year, booked_fees,
    from_cents(whole_quotient(in_cents(fund_size) * (rate_days * 1000000)::HUGEINT, 365000000)) AS expected_fees,
    booked_fees - expected_fees AS gap
FROM accrued
