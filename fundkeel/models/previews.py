"""Model previews for inspection after a build.

Previews of expensive models select the required fact rows before computing anything, instead of building the full
model and then applying a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.models.intermediate import irr_series_rows, with_fund_names
from fundkeel.models.mart import valuation_performance
from fundkeel.models.valuations import DATE_JOIN_KEYS
from fundkeel.operators.running import over, running_window, with_running_totals
from fundkeel.sources.files import checkpoint

_AMOUNT_COLUMNS = [
    "cumulative_paid_in_chf",
    "cumulative_distributions_chf",
    "nav_amount_chf",
]
_MULTIPLE_COLUMNS = ["dpi", "rvpi", "tvpi"]

PERFORMANCE_COLUMNS = [
    "nav_id",
    "fund_id",
    "fund_name",
    "valuation_date",
    *_AMOUNT_COLUMNS,
    *_MULTIPLE_COLUMNS,
    "break_even_flag",
]
PERFORMANCE_ORDER = ["fund_id", "valuation_date", "nav_id"]
JCURVE_ORDER = ["fund_id", "cashflow_date"]
IRR_ORDER = [
    "valuation_date",
    "irr_event_date",
    "irr_row_type",
    "irr_cashflow_amount_chf",
]


def preview_jcurves(curves: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` J-curve points, ordered by fund and date."""
    return curves.orderBy(*JCURVE_ORDER).limit(limit)


def preview_performance(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` mart rows by fund and valuation date, at full precision and including total value."""
    valuations = fact_nav.select(
        *PERFORMANCE_ORDER, "date_id", "nav_amount", "nav_amount_chf"
    )
    preview_valuations = checkpoint(valuations.orderBy(*PERFORMANCE_ORDER).limit(limit))
    flows, funds = (
        table.join(preview_valuations, "fund_id", "left_semi")
        for table in (fact_cashflows, dim_fund)
    )
    return (
        valuation_performance(preview_valuations, flows)
        .join(funds, "fund_id", "left")
        .select(*PERFORMANCE_COLUMNS, "total_value_chf")
        .orderBy(*PERFORMANCE_ORDER)
        .limit(limit)
    )


def round_for_display(preview: DataFrame) -> DataFrame:
    """Round a performance preview's amounts and multiples to two decimals. Values that overflow become null."""
    types = dict.fromkeys(_AMOUNT_COLUMNS, "DECIMAL(18,2)") | dict.fromkeys(
        _MULTIPLE_COLUMNS, "DECIMAL(10,2)"
    )
    return preview.withColumns(
        {
            name: F.expr(f"try_cast({name} AS {data_type})")
            for name, data_type in types.items()
        }
    )


def limit_irr_inputs(irr_inputs: DataFrame, limit: int) -> DataFrame:
    """Return one fund's first ``limit`` IRR input rows, ordered by valuation date, event date, row type and amount."""
    columns = [
        "fund_id",
        "fund_name",
        "valuation_date",
        "irr_event_date",
        "irr_cashflow_amount_chf",
        "irr_row_type",
    ]
    return irr_inputs.select(*columns).orderBy(*IRR_ORDER).limit(limit)


def preview_irr_inputs(
    fact_nav: DataFrame,
    fact_cashflows: DataFrame,
    dim_fund: DataFrame,
    fund_id: int,
    limit: int,
) -> DataFrame:
    """Apply ``limit_irr_inputs`` to one fund, building only the part of its series that could appear in the result."""
    fund_tables = (
        table.filter(F.col("fund_id") == fund_id)
        for table in (fact_nav, fact_cashflows, dim_fund)
    )
    return limit_irr_inputs(
        build_irr_preview_candidates(*fund_tables, int(limit)), limit
    )


def build_irr_preview_candidates(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame, limit: int
) -> DataFrame:
    """Build at most ``3 * limit`` IRR input rows for a single fund, guaranteed to include its first ``limit``.

    Every earlier cash flow and valuation adds a preceding row, so the first ``limit`` of each are enough. Running
    counts then determine how many of those cash flows each valuation can contribute, and they are joined by row number.
    """
    earliest_nav = fact_nav.orderBy("valuation_date", "nav_amount_chf", "nav_id").limit(
        limit
    )
    valuations = with_fund_names(earliest_nav, dim_fund)
    flows = _get_earliest_flows(fact_cashflows, limit)
    # Rows of same-day restatements interleave when sorted, so they share the remaining row limit equally.
    day_window = "OVER (PARTITION BY fund_id, valuation_date)"
    preceding_rows = f"sum(flows + 1) {over(['fund_id'], 'valuation_date')} - sum(flows + 1) {day_window}"
    required_rows = (
        with_running_totals(
            valuations, flows, ["fund_id"], DATE_JOIN_KEYS, {"flows": "count(*)"}
        )
        .select(
            "*",
            *named(
                needed=f"least(flows, ceil(({limit} - ({preceding_rows})) / count(*) {day_window}))"
            ),
        )
        .filter("needed > 0")
        .selectExpr("*", "explode(sequence(1, needed)) AS number")
    )
    numbered_flows = flows.selectExpr(
        "*", f"row_number() {over(['fund_id'], 'cashflow_date, amount_chf')} AS number"
    )
    return irr_series_rows(
        valuations, required_rows.join(numbered_flows, ["fund_id", "number"])
    )


def _get_earliest_flows(fact_cashflows: DataFrame, limit: int) -> DataFrame:
    dated_flows = fact_cashflows.filter("cashflow_date IS NOT NULL")
    # Prefilter using daily counts, so that not every input partition sends its own top rows to the final sort.
    first_days = (
        dated_flows.groupBy("fund_id", "date_id")
        .count()
        .selectExpr(
            "date_id",
            f"sum(count) {running_window(['fund_id'], 'date_id')} - count AS earlier",
        )
        .filter(F.col("earlier") < limit)
        .limit(limit)
    )
    flows = dated_flows.join(first_days, "date_id", "left_semi").select(
        "fund_id", "cashflow_date", "amount_chf"
    )
    return flows.orderBy("cashflow_date", "amount_chf").limit(limit)
