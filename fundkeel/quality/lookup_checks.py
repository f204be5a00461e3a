"""Data quality checks for the two reference tables: FX rates and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import (
    clean_code,
    comma_list,
    date_from_key,
    fraction,
    is_yes,
    named,
)
from fundkeel.models.calendar import DAY_ATTRIBUTES, DAY_FLAGS
from fundkeel.operators.running import previous_non_null

# The rate and its inverse are rounded separately, so their product is only approximately 1.
INVERSE_TOLERANCE = "0.0001"


def check_rate_coverage(fx_rates: DataFrame) -> DataFrame:
    """Report coverage and quality of FX rates to CHF per currency and year. Undated rows have a null year.

    FX conversion uses the latest rate regardless of age, so ``longest_gap_days`` indicates worst-case staleness.
    Gaps and rate changes are attributed to the year in which they end.
    """
    daily_rates = (
        fx_rates.filter(f"{clean_code('to_currency')} = 'CHF'")
        .distinct()
        .groupBy(
            *named(currency=clean_code("from_currency"), day=date_from_key("date_key"))
        )
        .agg(
            *named(
                rows="count(*)",
                positive="count_if(fx_rate > 0)",
                wrong_inverses=f"count_if(fx_rate > 0 AND abs(fx_rate * inverse_rate - 1) > {INVERSE_TOLERANCE})",
                rate="max_by(fx_rate, fx_rate_id) FILTER (WHERE fx_rate > 0)",
            )
        )
        .selectExpr(
            "*", "if(day IS NULL OR rate IS NULL, NULL, struct(day, rate)) AS quote"
        )
        .selectExpr(
            "*", f"{previous_non_null('quote', ['currency'], 'day')} AS previous"
        )
    )
    return daily_rates.groupBy("currency", *named(calendar_year="year(day)")).agg(
        *named(
            quoted_days="count(quote)",
            corrected_days="count_if(quote IS NOT NULL AND positive > 1)",
            unusable_rows="sum(if(day IS NULL, rows, rows - positive))",
            wrong_inverse_rows="sum(wrong_inverses)",
            longest_gap_days="max(datediff(quote.day, previous.day))",
            largest_move=f"max(abs({fraction('quote.rate', 'previous.rate')} - 1))",
        )
    )


def count_calendar_errors(dim_date: DataFrame) -> DataFrame:
    """For each date dimension attribute, count the valid dates with an incorrect value and report the earliest.

    Reports group by these attributes as delivered, so an incorrect value shifts figures between periods.
    """
    error_conditions = {
        name: f"{name} <> {value}" for name, value in DAY_ATTRIBUTES.items()
    }
    error_conditions |= {
        name: f"{is_yes(name)} <> ({condition})"
        for name, condition in DAY_FLAGS.items()
    }
    stack_args = comma_list(
        f"'{name}', {condition}" for name, condition in error_conditions.items()
    )
    return (
        dim_date.filter("full_date IS NOT NULL")
        .selectExpr(
            "full_date",
            f"stack({len(error_conditions)}, {stack_args}) AS (column_name, wrong)",
        )
        .groupBy("column_name")
        .agg(
            *named(
                days="count(*)",
                wrong_days="count_if(wrong)",
                first_wrong_date="min(if(wrong, full_date, NULL))",
            )
        )
    )
