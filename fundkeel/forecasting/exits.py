"""Exit probability forecasts for held assets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.forecasting.regression import clip, fit_probability, build_ramp_features
from fundkeel.functions import fraction, named
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import running_window
from fundkeel.operators.salting import HotKeys
from fundkeel.sources.files import checkpoint

_CATEGORICAL_COLUMNS = ["asset_type", "strategy"]

# Smoothing pseudo-count that shrinks the exit rates of rare asset types and strategies toward the overall rate.
PRIOR_EXAMPLES = 20


def _build_year_end_holdings(
    assets: DataFrame, fact_asset_values: DataFrame, last_year: int
) -> DataFrame:
    """Return one row per held asset and year end through ``last_year``, with the latest ``report`` as of that date.

    ``exit_year`` is null unless the exit occurred by the end of ``last_year``.
    """
    holdings = (
        assets.selectExpr(
            "*",
            f"if(year(exit_date) <= {last_year}, year(exit_date), NULL) AS exit_year",
        )
        .selectExpr("*", f"coalesce(exit_year - 1, {last_year}) AS last_held")
        .filter("year(entry_date) <= last_held")
        .selectExpr(
            "*",
            "explode(sequence(year(entry_date), last_held)) AS year",
            "true AS is_held",
        )
    )
    valuations = fact_asset_values.select(
        "asset_id",
        "date_id",
        "asset_snapshot_id",
        *named(
            year="year(valuation_date)",
            unrealized=fraction("fair_value", "cumulative_invested"),
            realized=fraction("cumulative_proceeds", "cumulative_invested"),
        ),
    ).filter(f"year <= {last_year}")
    year_end_values = get_latest_per_key(
        valuations,
        ["asset_id", "year"],
        ["date_id", "asset_snapshot_id"],
        ["unrealized", "realized"],
    )
    reports = year_end_values.selectExpr(
        "asset_id",
        "year",
        "struct(unrealized, realized) AS reported",
        "false AS is_held",
    )
    return (
        holdings.unionByName(reports, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"last(reported, true) {running_window(['asset_id'], 'year, is_held')} AS report",
        )
        .filter("is_held")
    )


def _with_exit_rate_lift(snapshots: DataFrame) -> DataFrame:
    """Target-encode each categorical column as ``<category>_lift``: the smoothed exit rate minus the overall rate.

    Every distinct value is encoded, regardless of cardinality. Nulls and values without labelled rows get 0.
    """
    training_df = snapshots.filter("exits_in_time IS NOT NULL")
    overall_rate = (
        training_df.agg(*named(rate="avg(int(exits_in_time))")).first().rate or 0.0
    )
    lift_expr = f"(count_if(exits_in_time) - {overall_rate!r}D * count(*)) / (count(*) + {PRIOR_EXAMPLES})"
    encoded_df = snapshots
    for category in _CATEGORICAL_COLUMNS:
        lifts = training_df.groupBy(category).agg(
            *named(**{f"{category}_lift": lift_expr})
        )
        encoded_df = HotKeys(category, snapshots).lookup(encoded_df, "asset_id", lifts)
    return encoded_df.fillna(
        0, [f"{category}_lift" for category in _CATEGORICAL_COLUMNS]
    )


def forecast_exits(
    assets: DataFrame,
    fact_asset_values: DataFrame,
    dim_fund: DataFrame,
    last_year: int,
    horizon_years: int,
) -> DataFrame:
    """Return the exit probability and actual outcome over the horizon for assets held at the end of ``last_year``.

    ``assets`` is the asset master with both date keys and parsed dates. Assets with an invalid exit key are not scored.
    To avoid data leakage, the model trains only on year ends whose horizon had elapsed by the end of ``last_year``.
    """
    last_year = int(last_year)
    horizon_years = int(horizon_years)
    asset_master = assets.select(
        "asset_id", "fund_id", "asset_type", "entry_date", "exit_date", "exit_date_key"
    )
    funds = dim_fund.select("fund_id", "strategy", "vintage_year", "fund_life_years")
    exits_within_horizon = f"coalesce(exit_year <= year + {horizon_years}, false)"
    snapshots = checkpoint(
        _build_year_end_holdings(
            asset_master.join(funds, "fund_id", "left"), fact_asset_values, last_year
        ).select(
            "asset_id",
            "year",
            "exit_year",
            "exit_date",
            "exit_date_key",
            "report",
            *named(
                **{
                    category: f"lower(trim({category}))"
                    for category in _CATEGORICAL_COLUMNS
                },
                days_held="datediff(make_date(year, 12, 31), entry_date)",
                fund_years_left="double(vintage_year) + fund_life_years - year",
                exits_in_time=f"if(year <= {last_year - horizon_years}, {exits_within_horizon}, NULL)",
            ),
        )
    )
    snapshots = _with_exit_rate_lift(snapshots)
    features = [
        *build_ramp_features("days_held / 365", [0, 1, 2, 3, 4, 6]),
        *build_ramp_features("coalesce(fund_years_left, 5)", [0, 10]),
        clip("coalesce(report.unrealized, 1)", 0, 3),
        clip("report.realized", 0, 2),
        *(f"{category}_lift" for category in _CATEGORICAL_COLUMNS),
    ]
    probability_expr = fit_probability(
        snapshots.filter("exits_in_time IS NOT NULL"),
        features,
        "exits_in_time",
        default="0.5",
    )
    return snapshots.filter(
        f"year = {last_year} AND (exit_date_key IS NULL OR exit_date IS NOT NULL)"
    ).select(
        "asset_id",
        "days_held",
        *named(
            exited=f"coalesce(year(exit_date) <= {last_year + horizon_years}, false)",
            exit_probability=probability_expr,
        ),
    )
