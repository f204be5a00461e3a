"""Asset report jobs that read a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.assets import deals
from fundkeel.models.star import Star


def asset_moic(spark: SparkSession, location: str) -> DataFrame:
    """Each asset's latest gross multiple against the one planned at entry."""
    star = Star.at(spark, location)
    return deals.compute_latest_multiples(star.fact_asset_values, star.listed_assets)


def sector_returns_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Pooled multiples and capital losses per sector at every year end."""
    star = Star.at(spark, location)
    return deals.compute_sector_returns(
        star.fact_asset_values, star.listed_assets, star.dim_date
    )
