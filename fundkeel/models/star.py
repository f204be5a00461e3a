"""Dimensions and facts as lazy DataFrames over the raw tables, for jobs that do not need them materialized."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models import dimensions, facts, staging
from fundkeel.sources.raw import RawTables, Tables


def _stored_or_defined(define: Callable[[Star], DataFrame]) -> cached_property:
    return cached_property(
        lambda star: (
            define(star) if star.warehouse is None else star.warehouse[define.__name__]
        )
    )


class Star:
    """Lazy star schema. Each model is a projection, so a job reads only the raw tables and columns it uses.

    If a built ``warehouse`` is given, the three core dimensions and three core facts are read from it instead.
    """

    def __init__(self, raw: Tables, warehouse: Tables | None = None) -> None:
        self.raw = raw
        self.warehouse = warehouse

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Star:
        """Create a star schema over the raw tables in the directory ``location``."""
        return cls(RawTables(spark, location))

    @cached_property
    def stg_funds(self) -> DataFrame:
        return staging.stg_funds(self.raw["funds"])

    @cached_property
    def stg_cashflows(self) -> DataFrame:
        return staging.stg_cashflows(self.raw["cashflows"])

    @cached_property
    def stg_nav(self) -> DataFrame:
        return staging.stg_nav(self.raw["fund_navs"])

    @_stored_or_defined
    def dim_fund(self) -> DataFrame:
        return dimensions.dim_fund(self.stg_funds)

    @_stored_or_defined
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.raw["date_dim"])

    @_stored_or_defined
    def dim_investor(self) -> DataFrame:
        return dimensions.dim_investor(self.raw["investors"])

    @cached_property
    def listed_assets(self) -> DataFrame:
        return dimensions.listed_assets(self.raw["asset_master"])

    @_stored_or_defined
    def fact_cashflows(self) -> DataFrame:
        return facts.fact_cashflows(self.stg_cashflows)

    @_stored_or_defined
    def fact_nav(self) -> DataFrame:
        return facts.fact_nav(self.stg_nav)

    @_stored_or_defined
    def fact_commitments(self) -> DataFrame:
        return facts.fact_commitments(self.raw["commitments"])

    @cached_property
    def fact_investor_cashflows(self) -> DataFrame:
        return facts.fact_investor_cashflows(self.raw["investor_cashflows"])

    @cached_property
    def fact_asset_values(self) -> DataFrame:
        return facts.fact_asset_values(self.raw["asset_snapshots"])
