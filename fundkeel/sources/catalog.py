"""Spark catalog entries for each layer, such as ``raw.funds`` and ``mart.fact_nav``, shared by all sessions.

Each table is registered as a view over its current folder, and every write atomically repoints the view. Spark
resolves views at query time, so dependent views pick up the new data in every session.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fundkeel.functions import aliased, text_literal
from fundkeel.sources.files import qualify_path

# Serializes view updates so that two jobs in one process cannot interleave their catalog changes.
rename_lock = threading.RLock()

# View property that stores the path of the underlying table.
_PATH_PROPERTY = "fundkeel.table"


class Layer:
    """A catalog schema for one layer. Multiple warehouses can share a catalog by each using its own ``prefix``."""

    def __init__(self, spark: SparkSession, layer: str, prefix: str = "") -> None:
        self.spark = spark
        self.schema = prefix + layer
        if not self.schema.isidentifier():
            raise ValueError(
                f"A layer is named with letters, digits and underscores, not {self.schema!r}"
            )

    def name_of(self, table: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{table}"

    def create(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")

    def define(self, view: str, query: str) -> None:
        """Create or alter the view. ``CREATE OR REPLACE`` is avoided because it would briefly drop the view."""
        command = (
            "ALTER" if self.spark.catalog.tableExists(self.name_of(view)) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.name_of(view)} AS {query}")

    def point(self, table: str, path: str, folder: str, schema: StructType) -> None:
        """Register the table at ``path`` as a view over its current Parquet ``folder``."""
        columns = aliased(
            **{
                field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in schema
            }
        )
        self.define(
            table,
            f"SELECT {columns} FROM parquet.`{qualify_path(self.spark, folder).replace('`', '``')}`",
        )
        path_property = (
            f"'{_PATH_PROPERTY}' = {text_literal(qualify_path(self.spark, path))}"
        )
        self.spark.sql(
            f"ALTER VIEW {self.name_of(table)} SET TBLPROPERTIES ({path_property})"
        )

    def stands_for(self, table: str, path: str) -> bool:
        """Return whether the view is registered for the table at ``path``."""
        if not self.spark.catalog.tableExists(self.name_of(table)):
            return False
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
        )
        return properties.get(_PATH_PROPERTY) == qualify_path(self.spark, path)


def update_table_locations(
    spark: SparkSession,
    layer: str,
    table: str,
    path: str,
    folder: str,
    schema: StructType,
) -> None:
    """Repoint every view registered for the table at ``path``, under any prefix, to the newly written ``folder``."""
    with rename_lock:
        for (schema_name,) in spark.sql(f"SHOW SCHEMAS LIKE '*{layer}'").collect():
            if schema_name.isidentifier() and Layer(spark, schema_name).stands_for(
                table, path
            ):
                Layer(spark, schema_name).point(table, path, folder, schema)
