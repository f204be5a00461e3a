"""Spark session setup for the CLI, and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Wide projections can generate methods too large to JIT-compile; above this size Spark skips whole-stage codegen.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_BYTES = 8_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure memory and partition counts through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("fundkeel").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            _METHOD_LIMIT: str(_COMPILED_BYTES),
            # Lets a task write its few year partitions without first sorting its rows by year.
            "spark.sql.maxConcurrentOutputFileWriters": "16",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap a session's generated method size at the JIT limit used by ``build_session``."""
    previous_limit = spark.conf.get(_METHOD_LIMIT)
    if int(previous_limit) <= _COMPILED_BYTES:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, _COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT, previous_limit)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small tables do not leave the cluster idle.

    Waits for every job to finish before raising the first failure in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
