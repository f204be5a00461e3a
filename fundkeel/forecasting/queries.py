"""Model fitting and forecasting jobs that read a directory of raw tables. Forecasts include actuals booked to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.forecasting import exits, pacing, projection, shapes
from fundkeel.models.staging import with_dates
from fundkeel.models.star import Star


def drawdown_curve_fit(spark: SparkSession, location: str) -> DataFrame:
    """Per strategy, the yearly rate at which funds draw down their commitments."""
    star = Star.at(spark, location)
    return pacing.fit_drawdown_rates(star.fact_nav, star.dim_fund)


def capital_call_forecast(
    spark: SparkSession, location: str, last_year: int = 2024
) -> DataFrame:
    """Each fund's expected capital calls in the year after ``last_year``, as a share of fund size."""
    star = Star.at(spark, location)
    return pacing.forecast_capital_calls(
        star.dim_fund, star.fact_cashflows, star.fact_nav, last_year
    )


def asset_exit_forecast(
    spark: SparkSession, location: str, last_year: int = 2023, horizon_years: int = 2
) -> DataFrame:
    """Probability of exit within ``horizon_years`` for each asset held at the end of ``last_year``."""
    star = Star.at(spark, location)
    assets = with_dates(star.raw["asset_master"])
    return exits.forecast_exits(
        assets, star.fact_asset_values, star.dim_fund, last_year, horizon_years
    )


def fund_cashflow_projection(
    spark: SparkSession, location: str, last_year: int = 2025, horizon_years: int = 5
) -> DataFrame:
    """Each fund's projected calls, distributions, NAV and unfunded commitment in the years after ``last_year``."""
    star = Star.at(spark, location)
    return projection.project_cashflows(
        star.dim_fund, star.fact_nav, star.fact_cashflows, last_year, horizon_years
    )


def jcurve_shape_clusters(
    spark: SparkSession, location: str, last_vintage: int = 2020, clusters: int = 4
) -> DataFrame:
    """Mature funds clustered by J-curve shape over their first six years."""
    star = Star.at(spark, location)
    return shapes.cluster_jcurves(
        shapes.build_early_jcurves(star.dim_fund, star.fact_cashflows, last_vintage),
        clusters,
    )
