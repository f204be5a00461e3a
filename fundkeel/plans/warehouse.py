"""Warehouse build: dimensions and facts are materialized as tables, and all other models are views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundkeel.functions import comma_list
from fundkeel.models import dimensions, facts, intermediate, mart, staging
from fundkeel.models.star import Star
from fundkeel.operators.relations import Relation
from fundkeel.session import compilable_code, run_concurrently
from fundkeel.sources import catalog
from fundkeel.sources.files import new_scratch_folder
from fundkeel.sources.raw import RAW_LAYER, MissingTablesError, RawTables, Tables
from fundkeel.sources.stored import StoredTable

LAYERS = (RAW_LAYER, "staging", "intermediate", "mart")
MART = "mart_fund_quarterly_performance"
_YEAR_PARTITION_COLUMN = "date_year"


@dataclass(frozen=True)
class Model:
    """A transformation of raw tables and upstream models.

    If ``by_year_of`` names a date column, the table is partitioned by that column's year.
    """

    layer: str
    materialization: str
    define: Callable[..., Relation]
    reads: tuple[str, ...]
    by_year_of: str | None = None

    @property
    def name(self) -> str:
        return self.define.__name__

    def statement(self, prefix: str = "") -> str:
        """Return the view's SQL, with one CTE per input because every table reference triggers a file listing."""
        ctes = comma_list(
            f"{name} AS (SELECT * FROM {get_catalog_name(name, prefix)})"
            for name in self.reads
        )
        return f"WITH {ctes} {self.define(*self.reads)}"


_STAGING_INPUTS = ("stg_nav", "stg_cashflows", "stg_funds")

# Topologically sorted: each model is listed after its dependencies.
CORE_MODELS = (
    Model("staging", "view", staging.stg_funds, ("funds",)),
    Model("staging", "view", staging.stg_cashflows, ("cashflows",)),
    Model("staging", "view", staging.stg_nav, ("fund_navs",)),
    Model(
        "intermediate",
        "view",
        intermediate.int_fund_cashflows,
        ("stg_cashflows", "stg_funds"),
    ),
    Model(
        "intermediate",
        "view",
        intermediate.int_fund_cashflows_cumulative,
        ("stg_cashflows", "stg_funds"),
    ),
    Model(
        "intermediate",
        "view",
        intermediate.int_fund_performance_snapshots,
        _STAGING_INPUTS,
    ),
    Model("intermediate", "view", intermediate.int_fund_irr_inputs, _STAGING_INPUTS),
    Model("mart", "table", dimensions.dim_fund, ("stg_funds",)),
    Model("mart", "table", dimensions.dim_date, ("date_dim",)),
    Model("mart", "table", dimensions.dim_investor, ("investors",)),
    Model(
        "mart",
        "table",
        facts.fact_cashflows,
        ("stg_cashflows",),
        by_year_of="cashflow_date",
    ),
    Model("mart", "table", facts.fact_nav, ("stg_nav",), by_year_of="valuation_date"),
    Model(
        "mart",
        "table",
        facts.fact_commitments,
        ("commitments",),
        by_year_of="commitment_date",
    ),
    Model(
        "mart",
        "view",
        mart.mart_fund_quarterly_performance,
        ("fact_nav", "fact_cashflows", "dim_fund", "dim_date"),
    ),
)

# Built on request, because they need raw tables that not every administrator sends.
OPTIONAL_MODELS = (
    Model("staging", "view", dimensions.listed_assets, ("asset_master",)),
    Model("mart", "view", facts.fact_asset_values, ("asset_snapshots",)),
    Model(
        "mart",
        "table",
        dimensions.dim_asset,
        ("listed_assets", "stg_cashflows", "fact_asset_values"),
    ),
    Model(
        "mart",
        "table",
        facts.fact_investor_cashflows,
        ("investor_cashflows",),
        by_year_of="cashflow_date",
    ),
)

MODELS = {model.name: model for model in CORE_MODELS + OPTIONAL_MODELS}
CORE_NAMES = tuple(model.name for model in CORE_MODELS)
CORE_TABLES = tuple(
    model.name for model in CORE_MODELS if model.materialization == "table"
)


class Warehouse:
    """Builds and reads the models derived from ``raw``, storing tables in ``<location>/<layer>/<model>``."""

    def __init__(self, spark: SparkSession, raw: Tables, location: str) -> None:
        self.spark = spark
        self.raw = raw
        self.location = location

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        raw_location: str,
        location: str | None = None,
        ledger: str | None = None,
    ) -> Warehouse:
        """Create a warehouse over a folder of raw tables, stored in a scratch folder unless ``location`` is given.

        ``ledger`` is the folder of a cleaned ledger, to be read in place of the raw cash flows.
        """
        raw = RawTables(spark, raw_location, {"cashflows": ledger} if ledger else None)
        return cls(spark, raw, location or new_scratch_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a raw table or model by name, reflecting the current table contents."""
        if name not in MODELS:
            return self.raw[name]
        return (
            self.table(name).read().drop(_YEAR_PARTITION_COLUMN)
            if MODELS[name].materialization == "table"
            else self._defined(name)
        )

    def table(self, name: str) -> StoredTable:
        """Return the ``StoredTable`` that backs a model."""
        return StoredTable(self.spark, f"{self.location}/{MODELS[name].layer}/{name}")

    def between(self, name: str, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Read a fact table's rows from ``start_date`` to ``end_date`` inclusive, pruning partitions by year."""
        pruned_df = (
            self.table(name)
            .read()
            .filter(
                F.col(_YEAR_PARTITION_COLUMN).between(start_date.year, end_date.year)
            )
        )
        return pruned_df.filter(
            F.col(MODELS[name].by_year_of).between(start_date, end_date)
        ).drop(_YEAR_PARTITION_COLUMN)

    def build(
        self, names: Sequence[str] = CORE_NAMES, prefix: str = ""
    ) -> dict[str, DataFrame]:
        """Write and publish the named core models and their dependencies. An interrupted build is safe to rerun."""
        self.write(names)
        return self.publish(names, prefix)

    def write(self, names: Sequence[str] = CORE_NAMES) -> dict[str, DataFrame]:
        """Overwrite and return the named tables and those that the named views depend on, leaving others unchanged.

        Tables do not depend on each other, so they are written concurrently.
        """
        tables = [
            model.name
            for model in _resolve_dependencies(names)
            if model.materialization == "table"
        ]
        write_tasks = [
            partial(self.replace, name, self._defined(name)) for name in tables
        ]
        with compilable_code(self.spark):
            return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``. Its catalog entry and dependent views reflect the new data immediately."""
        model, table = MODELS[name], self.table(name)
        if model.by_year_of is None:
            stored_df = table.replace(df)
        else:
            # Rebalancing coalesces small year partitions into few files and splits large ones across many tasks.
            rebalanced_df = df.selectExpr(
                "*", f"year({model.by_year_of}) AS {_YEAR_PARTITION_COLUMN}"
            ).hint("rebalance", _YEAR_PARTITION_COLUMN)
            stored_df = table.replace(rebalanced_df, [_YEAR_PARTITION_COLUMN]).drop(
                _YEAR_PARTITION_COLUMN
            )
        catalog.update_table_locations(
            self.spark, model.layer, name, table.path, *table.folders(), df.schema
        )
        return stored_df

    def publish(
        self, names: Sequence[str] = CORE_NAMES, prefix: str = ""
    ) -> dict[str, DataFrame]:
        """Register core models and their dependencies in the catalog as ``<prefix><layer>.<model>``.

        Returns the named models. No data is written: tables must already exist, and views are not materialized.
        ``self.raw`` must be a ``RawTables`` instance.
        """
        models = _resolve_dependencies(names)
        layers = {layer: catalog.Layer(self.spark, layer, prefix) for layer in LAYERS}

        def register_relation(name: str) -> None:
            if name not in MODELS:
                self.raw.publish(name, prefix)
            elif (model := MODELS[name]).materialization == "table":
                table = self.table(name)
                layers[model.layer].point(
                    name, table.path, *table.folders(), self._defined(name).schema
                )
            else:
                layers[model.layer].define(name, model.statement(prefix))

        missing_tables = [
            m.name
            for m in models
            if m.materialization == "table" and not self.table(m.name).exists()
        ]
        if missing_tables:
            raise MissingTablesError(self.location, missing_tables)
        view_layers = {
            model.name: model.layer
            for model in models
            if model.materialization == "view"
        }
        tables = {
            name for model in models for name in (model.name, *model.reads)
        } - view_layers.keys()
        with catalog.rename_lock:
            for layer in layers.values():
                layer.create()
            staging_views = {
                name for name in view_layers if view_layers[name] == "staging"
            }
            for batch in (tables, staging_views, view_layers.keys() - staging_views):
                run_concurrently(
                    self.spark, [partial(register_relation, name) for name in batch]
                )
            return read_published_models(self.spark, names, prefix)

    def _defined(self, name: str) -> DataFrame:
        return MODELS[name].define(
            *(self[dependency] for dependency in MODELS[name].reads)
        )


def load_star_schema(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> Star:
    """Load the star schema from the raw tables in ``location``, or from a built ``warehouse`` if one is given."""
    raw = RawTables(spark, location)
    return Star(raw, None if warehouse is None else Warehouse(spark, raw, warehouse))


def get_catalog_name(name: str, prefix: str = "") -> str:
    """Return the qualified catalog name of a model or raw table."""
    return f"{prefix}{MODELS[name].layer if name in MODELS else RAW_LAYER}.{name}"


def read_published_models(
    spark: SparkSession, names: Sequence[str] = CORE_NAMES, prefix: str = ""
) -> dict[str, DataFrame]:
    """Read the named models as currently published in the catalog.

    Raises ``MissingTablesError`` listing any missing models, and ``ValueError`` if the mart is not a view or
    does not have the columns that reports rely on, in the expected order.
    """
    catalog_names = {name: get_catalog_name(name, prefix) for name in names}
    missing = [
        name for name in catalog_names.values() if not spark.catalog.tableExists(name)
    ]
    if missing:
        raise MissingTablesError("the catalog", missing)
    models = dict(
        zip(
            catalog_names,
            run_concurrently(
                spark, [partial(spark.table, name) for name in catalog_names.values()]
            ),
        )
    )
    if MART in models:
        if (
            not spark.sql(f"SHOW VIEWS IN {prefix}mart LIKE '{MART}'")
            .filter("NOT isTemporary")
            .collect()
        ):
            raise ValueError(f"{catalog_names[MART]} should be a view, but is a table")
        if models[MART].columns != mart.MART_COLUMNS:
            raise ValueError(
                f"{MART} should have the columns {mart.MART_COLUMNS}, but has {models[MART].columns}"
            )
    return models


def build_report(built_models: dict[str, DataFrame]) -> DataFrame:
    """Return one row per built model with its layer, materialization and row count."""

    def summarize_model(model: Model) -> DataFrame:
        labels = {
            "model_name": model.name,
            "layer": model.layer,
            "materialization": model.materialization,
        }
        label_exprs = (f"'{label}' AS {column}" for column, label in labels.items())
        return built_models[model.name].selectExpr(
            *label_exprs, "count(*) AS row_count"
        )

    return reduce(
        DataFrame.union, (summarize_model(MODELS[name]) for name in built_models)
    )


def _resolve_dependencies(names: Sequence[str]) -> list[Model]:
    required_names = {MODELS[name].name for name in names}
    for model in reversed(MODELS.values()):
        if model.name in required_names:
            required_names.update(model.reads)
    return [model for model in MODELS.values() if model.name in required_names]
