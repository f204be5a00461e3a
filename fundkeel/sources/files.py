"""Hadoop file system helpers and shared scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert file statuses to paths, fetching them as one string to avoid a JVM round trip per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves identically in any session."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {folder}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, file_system.listStatus(hadoop_path))
    )


def list_folders_containing(spark: SparkSession, folder: str, name: str) -> set[str]:
    """Return the names of the subfolders of ``folder`` that contain a file called ``name``."""
    file_system, hadoop_path = _get_fs_and_path(spark, f"{folder}/*/{name}")
    return {
        path.split("/")[-2]
        for path in _statuses_to_paths(spark, file_system.globStatus(hadoop_path))
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="fundkeel-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that downstream steps can reuse the result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spooled(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a partitioned scratch table that is deleted when the context exits."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "spool")
    try:
        rows.write.partitionBy(*partition_by).parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)
