WITH days AS (
    SELECT date_of(date_key) AS d, COLUMNS(lambda name: NOT suffix(name, '_flag')),
        lower(trim(COLUMNS('(.*)_flag'), ' ')) IN ('yes', 'y', 'true', '1') AS '\1'
    FROM date_dim WHERE date_of(date_key) IS NOT NULL
), verdicts AS (
    SELECT d, day_number = day(d) AS day_number, day_name = dayname(d) AS day_name,
        day_of_week_iso = isodow(d) AS day_of_week_iso, week_of_year = week(d) AS week_of_year,
        month_number = month(d) AS month_number, month_name = monthname(d) AS month_name,
        month_short = strftime(d, '%b') AS month_short, quarter_label = 'Q' || quarter(d) AS quarter_label,
        quarter_number = quarter(d) AS quarter_number, calendar_year = year(d) AS calendar_year,
        year_quarter = year(d) || ' Q' || quarter(d) AS year_quarter, year_month = strftime(d, '%Y-%m') AS year_month,
        month_start = (month(d - 1) <> month(d)) AS month_start_flag,
        month_end = (month(d + 1) <> month(d)) AS month_end_flag,
        quarter_start = (quarter(d - 1) <> quarter(d)) AS quarter_start_flag,
        quarter_end = (quarter(d + 1) <> quarter(d)) AS quarter_end_flag,
        year_start = (year(d - 1) <> year(d)) AS year_start_flag, year_end = (year(d + 1) <> year(d)) AS year_end_flag,
        is_weekend = (isodow(d) > 5) AS is_weekend_flag
    FROM days
)
SELECT column_name, count(*) AS days, count(*) FILTER (NOT agrees) AS wrong_days,
    min(d) FILTER (NOT agrees) AS first_wrong_date
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (d)) INTO NAME column_name VALUE agrees)
GROUP BY column_name
