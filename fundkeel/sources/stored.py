"""Parquet tables with atomic writes.

``mode("overwrite")`` deletes a table before it writes the new one. Here every write goes to a new
numbered folder under the table's path and is committed only when Spark creates its ``_SUCCESS`` marker::

    fact_cashflows/00000001-full            superseded by the next full write
    fact_cashflows/00000002-full
    fact_cashflows/00000003-append-batch7   rows appended by the load named batch7

The table consists of its latest full write or compaction plus subsequent appends. Incremental loads
therefore write only new data, and readers are isolated from writers. Nothing is deleted;
``obsolete_folders`` lists what a retention job can remove. Only one writer is supported at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundkeel.sources import files

_FOLDER_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|compacted|append)(?:-(?P<load>\w+))?"
)


def validate_load_name(load_name: str) -> str:
    """Check that ``load_name`` is safe to use in a folder name, and return it."""
    if not re.fullmatch(r"\w+", load_name):
        raise ValueError(
            f"A load is named with letters, digits and underscores, not {load_name!r}"
        )
    return load_name


class _Write(NamedTuple):
    folder: str
    number: int
    kind: str
    load: str | None
    is_complete: bool


class StoredTable:
    """A Parquet table at ``path``. Merges require ``key``, and reads before the first write require ``schema``.

    Writes with a ``load_name`` are idempotent: a retry returns the rows from the original write.
    Overwriting the table resets the load history, while compaction preserves it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        folders = self.folders()
        if folders:
            return self._scan(*folders)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. Partitioned tables do not support appends."""
        return self._write(df, "full", None, partition_by)

    def append(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Append ``df`` and return the written rows."""
        return self._write(df, "append", load_name)

    def insert_missing(self, df: DataFrame, load_name: str | None = None) -> DataFrame:
        """Insert rows whose key is not yet in the table and return the written rows. ``df`` must be unique by key."""
        if self.exists():
            df = df.join(self._stored_keys_of(df), self.key, "left_anti").select(
                df.columns
            )
        return self.append(df, load_name)

    def compact(self) -> None:
        """Compact the table into one folder, sorting by the key (if any) to enable data skipping on lookups."""
        self._write(
            self.read().orderBy(*self.key) if self.key else self.read(),
            "compacted",
            None,
        )

    def folders(self) -> list[str]:
        """List the folders that make up the current contents, oldest first."""
        return [write.folder for write in self._live_writes()]

    def obsolete_folders(self, forget_loads: bool = False) -> list[str]:
        """List the folders of superseded and aborted writes that predate the current contents.

        A named load's folder is also its idempotency record, so it is included only with ``forget_loads``.
        Set that flag only once none of those loads can be retried.
        """
        live_writes = self._live_writes()
        obsolete_writes = [
            write
            for write in self._writes()
            if live_writes and write.number < live_writes[0].number
        ]
        return [
            write.folder
            for write in obsolete_writes
            if forget_loads or write.load is None
        ]

    def _stored_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the keys in ``df`` that already exist in the table.

        IDs mostly increase over time, so a range filter can use Parquet statistics to skip most of the history.
        With the table on the left of the join, a small batch is broadcast and the remaining history is not shuffled.
        """
        min_key, max_key = df.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        candidate_keys = (
            self.read()
            .select(self.key)
            .filter(F.col(self.key[0]).between(min_key, max_key))
        )
        return candidate_keys.join(df.select(self.key), self.key, "left_semi")

    def _writes(self) -> list[_Write]:
        committed = files.list_folders_containing(self.spark, self.path, "_SUCCESS")
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        return [
            _Write(
                f"{self.path}/{match[0]}",
                int(match["number"]),
                match["kind"],
                match["load"],
                match[0] in committed,
            )
            for match in matches
        ]

    def _live_writes(
        self, base_kinds: Sequence[str] = ("full", "compacted")
    ) -> list[_Write]:
        """Return the committed writes, starting from the latest one whose kind is in ``base_kinds``."""
        committed = [write for write in self._writes() if write.is_complete]
        base_number = max(
            (write.number for write in committed if write.kind in base_kinds), default=0
        )
        return [write for write in committed if write.number >= base_number]

    def _scan(self, *folders: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        load_name: str | None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        for write in self._live_writes(["full"]) if load_name is not None else ():
            if write.load == load_name:
                return self._scan(write.folder)
        writes = self._writes()
        suffix = "" if load_name is None else f"-{validate_load_name(load_name)}"
        folder_name = f"{writes[-1].number + 1 if writes else 1:08d}-{kind}{suffix}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = f"{self.path}/{folder_name}"
        writer.partitionBy(*partition_by).parquet(folder)
        if partition_by and not any(
            "=" in child for child in files.list_child_names(self.spark, folder)
        ):
            # An empty partitioned write leaves no file to infer the schema from, so rewrite it unpartitioned.
            return self._write(df.limit(0), kind, load_name)
        self.schema = self.schema or df.schema
        return self._scan(folder)
