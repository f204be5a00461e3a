"""Pass texts to NumPy code in small batches to bound memory usage.

By default an Arrow batch holds up to 64 MB. The JVM keeps two off-heap copies, Python keeps another, and array
operations need several times their input size. Batches are therefore capped and processed in even smaller groups,
so a task's memory usage scales with the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundkeel.llm.arrays import bounded_slices, mark_run_starts

BATCH_BYTES = 4 << 20
GROUP_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed memory overhead per text, including empty ones.
_BYTES_PER_TEXT = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def as_bytes(text_col: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(
        (F.col(text_col) if isinstance(text_col, str) else text_col).cast("binary"),
        F.lit(b""),
    )


def iter_text_groups(
    texts: pa.Array, group_bytes: int = GROUP_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each size-bounded group. Individual texts are never split."""
    for row_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT, group_bytes
    ):
        yield row_slice, texts[row_slice].to_pylist()


def per_text(
    batch_fn: Callable[[list[bytes]], object],
    result_type: str,
    text_col: str | Column,
    group_bytes: int = GROUP_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF. It must map a list of texts to an equal-length array."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply_in_groups(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(batch_fn(group), arrow_type)
            for _, group in iter_text_groups(texts, group_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply_in_groups(as_bytes(text_col))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_run_start = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))[-1]
        if last_run_start:
            yield batch[:last_run_start]
        carryover = [batch[last_run_start:]]
    yield from carryover
