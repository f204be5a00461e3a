"""Validate a built warehouse's tables and views, as exposed to SQL clients, against the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundkeel.display import show
from fundkeel.functions import chf_flows, comma_list, named
from fundkeel.models import previews
from fundkeel.models.star import Star
from fundkeel.models.valuations import DATE_ID_JOIN_KEYS
from fundkeel.operators.latest import get_top_n_per_key
from fundkeel.operators.running import with_totals
from fundkeel.plans.warehouse import CORE_TABLES, MART, read_published_models
from fundkeel.quality import model_checks
from fundkeel.session import compilable_code, run_concurrently
from fundkeel.sources.files import checkpoint, spooled
from fundkeel.sources.raw import Tables
from fundkeel.sources.stored import StoredTable

# Preview name -> (DataFrame, sort columns for display).
_Previews = dict[str, tuple[DataFrame, list[str]]]

# (check name, checked row count, failed row count).
_Counts = tuple[str, int, int]


class _CheckResult(NamedTuple):
    """A check's failing rows, with ``weight`` as the SQL expression for the number of failures per row.

    Call ``checked_rows`` only after ``failing`` has been written.
    """

    checked_rows: Callable[[], int]
    failing: DataFrame
    weight: str = "1"


def validate_warehouse(
    spark: SparkSession,
    raw: Tables,
    report_dir: str,
    prefix: str = "",
    fund_id: int = 1,
) -> DataFrame:
    """Run all checks on the models in the catalog, show the previews, and return one row per check.

    Neither the warehouse nor ``raw`` is modified. Under ``report_dir``, each check's failing rows are written to
    ``failures``, the full previews to ``previews``, and the result to ``summary``. Fails fast if a model is
    missing, or if the mart is not a view or lacks its expected columns.
    """
    models = read_published_models(spark, prefix=prefix)
    star = Star(raw)

    def run_check(name: str, check: _CheckResult) -> _Counts:
        failures, get_failed_count = _observe_count(check.failing, check.weight)
        StoredTable(spark, f"{report_dir}/failures/{name}").replace(failures)
        return name, check.checked_rows(), get_failed_count()

    def write_and_show_preview(
        name: str, df: DataFrame, sort_columns: list[str]
    ) -> None:
        table = StoredTable(spark, f"{report_dir}/previews/{name}")
        show(f"The start of {table.path}", table.replace(df).orderBy(*sort_columns))

    def run_checks_and_previews(
        checks: dict[str, _CheckResult], preview_specs: _Previews
    ) -> list[_Counts]:
        jobs = [partial(run_check, name, check) for name, check in checks.items()]
        return run_concurrently(
            spark,
            jobs
            + [
                partial(write_and_show_preview, name, *preview_specs[name])
                for name in preview_specs
            ],
        )[: len(checks)]

    def validate_core_tables() -> list[_Counts]:
        return run_checks_and_previews(
            {
                name: _check_rows_match(models[name], getattr(star, name))
                for name in CORE_TABLES
            },
            {},
        )

    def validate_mart() -> list[_Counts]:
        with spooled(
            models[MART].select(*previews.PERFORMANCE_COLUMNS, "total_value_chf")
        ) as mart:
            checks = {
                "mart_figures": _check_mart_metrics(mart, star),
                "tvpi_identity": _check_tvpi_identity(mart),
            }
            return run_checks_and_previews(checks, _build_mart_previews(mart))

    def validate_jcurves() -> list[_Counts]:
        with spooled(models["int_fund_cashflows_cumulative"]) as curves:
            preview = previews.preview_jcurves(
                _filter_first_funds(curves, 1_000), 1_000
            )
            return run_checks_and_previews(
                {"jcurve": _check_jcurves(curves, star)},
                {"jcurve": (preview, previews.JCURVE_ORDER)},
            )

    def validate_irr_inputs() -> list[_Counts]:
        irr_inputs = models["int_fund_irr_inputs"]
        preview = previews.limit_irr_inputs(
            irr_inputs.filter(f"fund_id = {int(fund_id)}"), 10_000
        )
        # The view first computes size statistics for all funds, even when filtered to one. One query does this only once.
        with _materialize_together(
            _find_invalid_irr_series(irr_inputs, star), preview
        ) as (failures, materialized_preview):
            check = _CheckResult(star.stg_nav.count, failures)
            return run_checks_and_previews(
                {"irr_inputs": check},
                {"irr_inputs": (materialized_preview, previews.IRR_ORDER)},
            )

    with compilable_code(spark):
        counts = chain.from_iterable(
            run_concurrently(
                spark,
                [
                    validate_core_tables,
                    validate_mart,
                    validate_jcurves,
                    validate_irr_inputs,
                ],
            )
        )
    values_sql = comma_list(
        f"('{name}', {checked}L, {failed}L)" for name, checked, failed in counts
    )
    summary = (
        spark.sql(f"VALUES {values_sql}")
        .toDF("check_name", "checked_rows", "failed_rows")
        .coalesce(1)
    )
    return StoredTable(spark, f"{report_dir}/summary").replace(
        summary.select("*", *named(passed="failed_rows = 0"))
    )


def _observe_count(
    df: DataFrame, weight: str = "1"
) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observation attached, and a function that gets the sum of ``weight`` after an action.

    Do not shuffle the result: Spark counts a retried task exactly once only in a query's final stage.
    """
    observation = Observation()
    return (
        df.observe(observation, *named(total=f"coalesce(sum({weight}), 0)")),
        lambda: observation.get["total"],
    )


@contextmanager
def _materialize_together(
    left: DataFrame, right: DataFrame
) -> Iterator[list[DataFrame]]:
    """Materialize two DataFrames in a single query and yield both results."""
    sides = {"left": left, "right": right}
    left_structs, right_structs = (
        df.selectExpr(f"struct(*) AS {side}") for side, df in sides.items()
    )
    with spooled(
        left_structs.unionByName(right_structs, allowMissingColumns=True)
    ) as combined:
        yield [
            combined.filter(f"{side} IS NOT NULL").select(f"{side}.*") for side in sides
        ]


def _check_rows_match(actual: DataFrame, expected: DataFrame) -> _CheckResult:
    """Compare actual and expected rows as multisets. ``surplus`` counts a row's extra copies, negative if missing."""
    signed = actual.selectExpr("*", "1 AS surplus").unionByName(
        expected.selectExpr("*", "-1 AS surplus")
    )
    # Pack each row into a struct so it is compared and shuffled as bytes, without decoding wide decimals at each step.
    packed = signed.select(F.struct(*expected.columns).alias("packed"), "surplus")
    count_aggs = named(stored="count_if(surplus > 0)", surplus="sum(surplus)")
    row_counts, get_checked_count = _observe_count(
        packed.groupBy("packed").agg(*count_aggs), "stored"
    )
    return _CheckResult(
        get_checked_count,
        row_counts.filter("surplus <> 0").select("packed.*", "surplus"),
        "abs(surplus)",
    )


def _check_mart_metrics(mart: DataFrame, star: Star) -> _CheckResult:
    valuations = star.fact_nav.selectExpr(
        "nav_id", "fund_id", "date_id", "nav_amount_chf AS raw_nav_amount_chf"
    )
    expected = with_totals(
        valuations,
        star.fact_cashflows,
        ["fund_id"],
        DATE_ID_JOIN_KEYS,
        chf_flows("raw_"),
    )
    joined, get_checked_count = _observe_count(
        mart.join(expected.drop("fund_id"), "nav_id", "full")
    )
    is_match = """nav_amount_chf <=> raw_nav_amount_chf AND cumulative_paid_in_chf <=> raw_paid_in_chf
                AND cumulative_distributions_chf <=> raw_distributions_chf"""
    return _CheckResult(get_checked_count, joined.filter(f"NOT ({is_match})"))


def _check_tvpi_identity(mart: DataFrame) -> _CheckResult:
    observed_mart, get_checked_count = _observe_count(mart)
    return _CheckResult(
        get_checked_count, model_checks.find_identity_violations(observed_mart)
    )


def _check_jcurves(curves: DataFrame, star: Star) -> _CheckResult:
    is_invalid = "points <> 1 OR NOT is_right"
    fund_window = "OVER (PARTITION BY fund_id)"
    fund_stats = named(
        wrong_days=f"count_if({is_invalid}) {fund_window}",
        first_wrong_date=f"min(if({is_invalid}, cashflow_date, NULL)) {fund_window}",
        has_flows=f"any(events > 0) {fund_window}",
    )
    daily_checks = model_checks.check_jcurve_days(curves, star.stg_cashflows)
    funds, get_checked_count = _observe_count(
        daily_checks.select("*", *fund_stats).filter("position = 1"), "int(has_flows)"
    )
    return _CheckResult(
        get_checked_count,
        funds.filter("wrong_days > 0").select(
            "fund_id", "wrong_days", "first_wrong_date"
        ),
    )


def _find_invalid_irr_series(irr_inputs: DataFrame, star: Star) -> DataFrame:
    profiles = star.stg_nav.select("nav_id").join(
        model_checks.profile_built_irr_series(irr_inputs), "nav_id", "left"
    )
    is_valid = (
        "terminal_rows = 1 AND (flow_rows = 0 OR last_flow_date <= valuation_date)"
    )
    return profiles.filter(f"({is_valid}) IS NOT TRUE")


def _build_mart_previews(mart: DataFrame) -> _Previews:
    sort_columns = previews.PERFORMANCE_ORDER
    top_rows = checkpoint(
        _filter_first_funds(mart, 1_000).orderBy(*sort_columns).limit(1_000)
    )
    preview = top_rows.drop("total_value_chf")
    columns = [
        *sort_columns,
        *(column for column in mart.columns if column not in sort_columns),
    ]
    latest = get_top_n_per_key(
        mart,
        columns[:1],
        comma_list(f"{column} DESC" for column in columns[1:]),
        1,
        "recency",
    )
    return {
        "total_value": (top_rows.orderBy(*sort_columns).limit(50), sort_columns),
        "full_precision": (preview, sort_columns),
        "two_decimals": (previews.round_for_display(preview), sort_columns),
        "latest_per_fund": (latest.select(columns), sort_columns),
    }


def _filter_first_funds(df: DataFrame, limit: int) -> DataFrame:
    """Filter to the funds that appear in the first ``limit`` rows by ``fund_id``, so only those need a full sort."""
    (max_fund_id,) = (
        df.select("fund_id")
        .orderBy("fund_id")
        .limit(limit)
        .agg(F.max("fund_id"))
        .first()
    )
    return df.filter(
        F.col("fund_id").isNull() | (F.col("fund_id") <= F.lit(max_fund_id))
    )
