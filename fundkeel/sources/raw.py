"""The raw layer: source tables looked up by name and read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from fundkeel.sources import catalog, files
from fundkeel.sources.schemas import SCHEMAS, WIDEST_SCHEMAS
from fundkeel.sources.stored import StoredTable

RAW_LAYER = "raw"


class Tables(Protocol):
    """Protocol for looking up tables by name. A plain dict of DataFrames satisfies it."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class MissingTablesError(LookupError):
    """Raised when required tables are missing from a location."""

    def __init__(self, location: str, names: Iterable[str]) -> None:
        self.names = list(names)
        super().__init__(f"Missing in {location}: {', '.join(self.names)}")


class RawTables:
    """The tables in one folder, read as a ``StoredTable`` (``<name>``) or else as plain Parquet (``<name>.parquet``).

    ``location_overrides`` maps individual tables to other folders, e.g. ``cashflows`` to a cleaned ledger's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        location_overrides: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.elsewhere = location_overrides or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.current_path(name))

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def current_path(self, name: str) -> str:
        """Return the path of the Parquet file or folder containing the table's current data."""
        path = self._find(name)
        if path is None:
            raise MissingTablesError(self.location, [name])
        return path

    def stored(self, name: str) -> StoredTable:
        """Return the ``StoredTable`` that loads write to, including the optional columns that jobs do not read."""
        folder = self.elsewhere.get(name, self.location)
        return StoredTable(self.spark, f"{folder}/{name}", schema=WIDEST_SCHEMAS[name])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and repoint its catalog views."""
        table = self.stored(name)
        table.replace(df)
        catalog.update_table_locations(
            self.spark,
            RAW_LAYER,
            name,
            table.path,
            self.current_path(name),
            SCHEMAS[name],
        )

    def publish(self, name: str, prefix: str = "") -> None:
        """Register the table in the catalog as ``<prefix>raw.<name>``. The schema must already exist."""
        layer = catalog.Layer(self.spark, RAW_LAYER, prefix)
        layer.point(
            name, self.stored(name).path, self.current_path(name), SCHEMAS[name]
        )

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising a ``MissingTablesError`` that lists all missing ones."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingTablesError(self.location, missing)

    def _find(self, name: str) -> str | None:
        table = self.stored(name)
        if folders := table.folders():
            return folders[-1]
        return (
            f"{table.path}.parquet"
            if files.exists(self.spark, f"{table.path}.parquet")
            else None
        )
