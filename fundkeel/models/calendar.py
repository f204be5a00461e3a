"""Generate date dimension rows for dates that the source calendar does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import key_from_date, named

# SQL expressions that derive each date dimension column from ``full_date``.
DAY_ATTRIBUTES = {
    "day_number": "day(full_date)",
    "day_name": "date_format(full_date, 'EEEE')",
    "day_of_week_iso": "weekday(full_date) + 1",
    "week_of_year": "weekofyear(full_date)",
    "month_number": "month(full_date)",
    "month_name": "date_format(full_date, 'MMMM')",
    "month_short": "monthname(full_date)",
    "quarter_label": "concat('Q', quarter(full_date))",
    "quarter_number": "quarter(full_date)",
    "calendar_year": "year(full_date)",
    "year_quarter": "concat(year(full_date), ' Q', quarter(full_date))",
    "year_month": "date_format(full_date, 'yyyy-MM')",
}
DAY_FLAGS = {
    "month_start_flag": "day(full_date) = 1",
    "month_end_flag": "full_date = last_day(full_date)",
    "quarter_start_flag": "day(full_date) = 1 AND month(full_date) % 3 = 1",
    "quarter_end_flag": "full_date = last_day(full_date) AND month(full_date) % 3 = 0",
    "year_start_flag": "dayofyear(full_date) = 1",
    "year_end_flag": "month(full_date) = 12 AND day(full_date) = 31",
    "is_weekend_flag": "weekday(full_date) >= 5",
}


def build_calendar_days(years: DataFrame) -> DataFrame:
    """Generate one row per day for each ``calendar_year``, with the date dimension's schema."""
    days = "sequence(make_date(calendar_year, 1, 1), make_date(calendar_year, 12, 31))"
    flags = {
        flag: f"if({condition}, 'Yes', 'No')" for flag, condition in DAY_FLAGS.items()
    }
    return years.selectExpr(f"explode({days}) AS full_date").select(
        *named(
            date_id=key_from_date("full_date"),
            full_date="full_date",
            **DAY_ATTRIBUTES,
            **flags,
        )
    )


def find_missing_days(
    dim_date: DataFrame,
    fact_cashflows: DataFrame,
    fact_nav: DataFrame,
    fact_commitments: DataFrame,
) -> DataFrame:
    """Return the days missing from ``dim_date``, from the earliest fact year through the year after the latest."""
    date_columns = "cashflow_date, notice_date, due_date"
    date_ranges = (
        fact_cashflows.selectExpr(
            f"least({date_columns}) AS earliest", f"greatest({date_columns}) AS latest"
        )
        .union(fact_nav.select("valuation_date", "valuation_date"))
        .union(fact_commitments.select("commitment_date", "commitment_date"))
    )
    years = date_ranges.agg(
        *named(
            years="sequence(year(min(earliest)), least(year(max(latest)) + 1, 9999))"
        )
    )
    return build_calendar_days(
        years.selectExpr("explode(years) AS calendar_year")
    ).join(dim_date, "date_id", "left_anti")
