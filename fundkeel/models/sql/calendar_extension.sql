WITH keys AS (
    SELECT unnest([date_key, notice_date_key, due_date_key]) AS day_key FROM cashflows
    UNION SELECT valuation_date_key FROM fund_navs
    UNION SELECT commitment_date_key FROM commitments
), span AS (
    SELECT make_date(year(min(date_of(day_key))), 1, 1) AS first_day,
        make_date(least(year(max(date_of(day_key))) + 1, 9999), 12, 31) AS last_day
    FROM keys
), days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS d FROM span
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date, day(d) AS day_number, dayname(d) AS day_name,
    isodow(d) AS day_of_week_iso, week(d) AS week_of_year, month(d) AS month_number, monthname(d) AS month_name,
    strftime(d, '%b') AS month_short, 'Q' || quarter(d) AS quarter_label, quarter(d) AS quarter_number,
    year(d) AS calendar_year, year(d) || ' Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month,
    if(month(d - 1) <> month(d), 'Yes', 'No') AS month_start_flag,
    if(month(d + 1) <> month(d), 'Yes', 'No') AS month_end_flag,
    if(quarter(d - 1) <> quarter(d), 'Yes', 'No') AS quarter_start_flag,
    if(quarter(d + 1) <> quarter(d), 'Yes', 'No') AS quarter_end_flag,
    if(year(d - 1) <> year(d), 'Yes', 'No') AS year_start_flag,
    if(year(d + 1) <> year(d), 'Yes', 'No') AS year_end_flag,
    if(isodow(d) > 5, 'Yes', 'No') AS is_weekend_flag
FROM days
WHERE date_id NOT IN (SELECT date_key FROM date_dim)
