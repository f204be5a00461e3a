"""Mutable Parquet tables, hash-partitioned so that an update reads and rewrites only the affected buckets.

Rows are assigned to buckets by hashing a bucket key, such as the fund ID. An update writes the affected buckets
under a new version number, which is committed by creating its marker::

    curves/bucket=7/version=1
    curves/bucket=7/version=4               the current rows of bucket 7
    curves/bucket=9/version=1               the current rows of bucket 9
    curves/_versions/4-update-200-batch3    commit marker for version 4 of a table with 200 buckets

As with ``StoredTable``, writes are atomic, nothing is deleted, and only one writer is supported at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundkeel.sources import files
from fundkeel.sources.stored import validate_load_name


class _Marker(NamedTuple):
    version: int
    kind: str
    buckets: int
    load: str


class BucketedTable:
    """A bucketed table at ``path``. A full write sets the bucket count to the session's shuffle partition count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_cols: Sequence[str],
        schema: StructType | str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.account = list(bucket_cols)
        self.schema = schema

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((marker.version for marker in self._live_markers()), default=0)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the bucket keys in ``keys_df``."""
        if keys_df is None:
            return self._scan(None)
        return self._scan(self._buckets_of(keys_df)).join(
            self._named_in(keys_df), self.account, "left_semi"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Earlier load names can then be reused."""
        self._write(df, "full", self._shuffle_partitions())

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_name: str | None = None,
    ) -> None:
        """Replace the rows matching the bucket keys in ``keys_df`` with the result of applying ``transform`` to them.

        Passing ``load_name`` makes the update idempotent.
        """
        if load_name is not None and validate_load_name(load_name) in (
            marker.load for marker in self._live_markers()
        ):
            return
        buckets = self._buckets_of(keys_df)
        affected_keys = self._named_in(keys_df)
        matched_df, unmatched_df = (
            self._scan(buckets).join(affected_keys, self.account, how)
            for how in ("left_semi", "left_anti")
        )
        self._write(
            unmatched_df.unionByName(transform(matched_df)),
            "update",
            self._bucket_count(),
            buckets,
            load_name or "",
        )

    def folders(self, buckets: Sequence[int] | None = None) -> list[str]:
        """List the current version folder of each of ``buckets``, or of all buckets by default."""
        live_versions = {marker.version for marker in self._live_markers()}
        return list(
            {
                bucket: folder
                for bucket, version, folder in self._written(buckets)
                if version in live_versions
            }.values()
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded versions and aborted writes, which a retention job can delete."""
        latest_version = self.version()
        current_folders = set(self.folders())
        return [
            folder
            for _, version, folder in self._written(None)
            if version < latest_version and folder not in current_folders
        ]

    def _written(self, buckets: Sequence[int] | None) -> list[tuple[str, int, str]]:
        folder_names = (
            files.list_child_names(self.spark, self.path)
            if buckets is None
            else [f"bucket={n}" for n in buckets]
        )
        return sorted(
            (
                bucket,
                int(version.removeprefix("version=")),
                f"{self.path}/{bucket}/{version}",
            )
            for bucket in folder_names
            if bucket.startswith("bucket=")
            for version in files.list_child_names(self.spark, f"{self.path}/{bucket}")
        )

    def _markers(self) -> list[_Marker]:
        marker_parts = (
            name.split("-")
            for name in files.list_child_names(self.spark, f"{self.path}/_versions")
        )
        return sorted(
            _Marker(int(version), kind, int(num_buckets), load_name)
            for version, kind, num_buckets, load_name in marker_parts
        )

    def _live_markers(self) -> list[_Marker]:
        committed = [marker for marker in self._markers() if marker.kind != "begun"]
        base_version = max(
            (marker.version for marker in committed if marker.kind == "full"), default=0
        )
        return [marker for marker in committed if marker.version >= base_version]

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _bucket_count(self) -> int:
        return next(
            (marker.buckets for marker in self._live_markers()),
            self._shuffle_partitions(),
        )

    def _bucket(self, num_buckets: int) -> Column:
        # Cast to string so that the hash does not depend on the width of an integer type.
        return F.pmod(
            F.xxhash64(*(F.col(name).cast("string") for name in self.account)),
            F.lit(num_buckets),
        )

    def _named_in(self, df: DataFrame) -> DataFrame:
        return df.select(self.account).distinct()

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._bucket(self._bucket_count()))).first()[0]

    def _scan(self, buckets: Sequence[int] | None) -> DataFrame:
        folders = self.folders(buckets)
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        num_buckets: int,
        affected_buckets: Sequence[int] = (),
        load_name: str = "",
    ) -> None:
        version = max((marker.version for marker in self._markers()), default=0) + 1
        files.make_folder(
            self.spark, f"{self.path}/_versions/{version}-begun-{num_buckets}-"
        )
        bucketed_df = df.to(self._scan([]).schema.toNullable()).withColumn(
            "bucket", self._bucket(num_buckets)
        )
        writer = (
            bucketed_df.hint("rebalance", "bucket")
            .withColumn("version", F.lit(version))
            .write
        )
        writer.mode("append").partitionBy("bucket", "version").parquet(self.path)
        # Buckets emptied by the update also need a new version.
        for bucket in affected_buckets:
            files.make_folder(
                self.spark, f"{self.path}/bucket={bucket}/version={version}"
            )
        files.make_folder(
            self.spark,
            f"{self.path}/_versions/{version}-{kind}-{num_buckets}-{load_name}",
        )
