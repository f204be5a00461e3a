"""Source mixing with target weights that vary during training. Runs entirely in the JVM.

A source's *schedule* lists its weights at evenly spaced points from the start of training to the end, with linear
interpolation between them. The schedule's integral determines the source's share of the words. Its documents are
sampled in a seeded order, over multiple epochs if the target exceeds the source's size. A document's *position* is the
training progress, from 0 to 1, at which the source's cumulative demand reaches that document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.frames import materialize, get_shuffle_partitions
from fundkeel.llm.words import word_count

# Non-null join key, so that equi-joins also match the null source.
_SOURCE_KEY = "coalesce(concat('=', source), '')"

_RANGES_PER_PARTITION = 16
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_schedules(
    documents: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` from ``cycle`` round-robin, in code point order with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = (
        documents.selectExpr("string(source) AS source")
        .distinct()
        .repartitionByRange(sort_order)
    )
    partitioned = materialize(
        sources.withColumn("part", F.spark_partition_id()), "sources"
    )
    # The unpartitioned window only processes one row per task.
    offset_sql = f"coalesce(sum(count) OVER (ORDER BY part {_PRECEDING_ROWS_FRAME}), 0)"
    offsets = (
        partitioned.groupBy("part").count().select("part", *named(before=offset_sql))
    )
    rank = F.expr(
        "before + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    return partitioned.join(offsets, "part").select(
        "source", schedules[(rank % len(cycle)).cast("int")].alias("schedule")
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    Size is the word count of ``text``, unless ``size`` names a column to use instead, such as a token count. The mix
    targets ``share`` of the total size. Each target is capped at ``max_repeats`` times its source's size, and the excess
    is redistributed to the other sources by weight. Documents are never split, so a source deviates from its target by
    at most half a document. The result is independent of the input partitioning.

    Null is treated as a regular source. Sources without a schedule are not sampled, and null or negative weights count
    as 0. Null and empty texts have size 0 and are never sampled. Duplicate rows and rows without an id each count as a
    document. Extra columns are preserved inside ``document``, regardless of their names.
    """
    range_bits = (
        get_shuffle_partitions(documents) * _RANGES_PER_PARTITION
    ).bit_length()
    hash_sql = f"xxhash64({int(seed)}L, coalesce(string(doc_id), string(struct(*))))"
    hashed = documents.select(
        F.struct("*").alias("document"),
        (
            word_count("text")
            if size is None
            else F.greatest(size, F.lit(0)).cast("long")
        ).alias("size"),
        *named(
            source_key=_SOURCE_KEY,
            lot=hash_sql,
            stretch=f"shiftright({hash_sql}, {64 - range_bits})",
        ),
    )
    # Compute running totals per hash range, so that a source of any size is distributed across all tasks.
    range_sizes = materialize(
        hashed.groupBy("source_key", "stretch").agg(*named(words="sum(size)")),
        "stretches",
    )
    range_offset_sql = f"coalesce(sum(words) OVER (PARTITION BY source_key ORDER BY stretch {_PRECEDING_ROWS_FRAME}), 0)"
    targets = _compute_source_targets(range_sizes, schedules, share, max_repeats)
    offsets = range_sizes.select(
        "source_key", "stretch", *named(before=range_offset_sql)
    ).join(targets, "source_key")
    local_offset_sql = f"coalesce(sum(size) OVER (PARTITION BY source_key, stretch ORDER BY lot, size {_PRECEDING_ROWS_FRAME}), 0)"
    with_offsets = hashed.select("*", *named(within=local_offset_sql)).join(
        offsets, ["source_key", "stretch"]
    )

    midpoints_sql = f"transform(sequence(0, {max_repeats - 1}), lap -> lap * source_size + before + within + size / 2)"
    sampled = F.expr(
        f"filter({midpoints_sql}, middle -> size > 0 AND middle <= target)"
    )
    return with_offsets.select(
        "document",
        "size",
        "source_size",
        "target",
        (F.size(sampled) * F.col("size")).alias("taken"),
        F.transform(
            sampled,
            lambda midpoint: _invert_cumulative_demand(midpoint / F.col("target")),
        ).alias("positions"),
    )


def sort_by_training_order(plan: DataFrame) -> DataFrame:
    """Return ``position`` and ``document`` for each occurrence of a document, globally sorted by position."""
    occurrences = plan.select(F.explode("positions").alias("position"), "document")
    return occurrences.orderBy("position", "document.doc_id")


def with_sequence(mix: DataFrame) -> DataFrame:
    """Return a zero-based ``sequence`` and the ``document`` for each row of a mix written to Parquet in training order.

    Spark orders input files by size rather than name, so the order is recovered from the file path and row index. File
    offsets are stored in a separate table, which Spark broadcasts if it is small. The sequence is null for rows that
    are not read directly from a single Parquet table.
    """
    document = F.struct("*").alias("document")
    try:
        metadata = mix.metadataColumn("_metadata")
        indexed = mix.select(
            document,
            metadata["file_path"].alias("path"),
            metadata["row_index"].alias("row"),
        )
    except AnalysisException:
        return mix.select(F.lit(None).cast("long").alias("sequence"), document)
    # The unpartitioned window only processes one row per file. Sort by length first: names get longer at part 100,000.
    offset_sql = f"coalesce(sum(rows) OVER (ORDER BY length(path), path {_PRECEDING_ROWS_FRAME}), 0)"
    file_key = named(file="xxhash64(path)")
    row_counts = indexed.groupBy("path").agg(*named(rows="max(row) + 1"))
    offsets = materialize(
        row_counts.select(*file_key, *named(before=offset_sql)), "files"
    )
    return (
        indexed.select("*", *file_key)
        .join(offsets, "file")
        .select(*named(sequence="before + row"), "document")
    )


def _compute_source_targets(
    range_sizes: DataFrame, schedules: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size, target, schedule and ``areas``, the schedule's cumulative integral at each point."""
    weights_sql = "transform(max(schedule), weight -> greatest(double(weight), 0D))"
    source_weights = schedules.groupBy(*named(source_key=_SOURCE_KEY)).agg(
        *named(weights=weights_sql)
    )
    schedule_sql = (
        "IF(size(weights) > 1, weights, array_repeat(coalesce(get(weights, 0), 0D), 2))"
    )
    add_trapezoid_sql = "(areas, i) -> array_append(areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2)"
    sources = materialize(
        range_sizes.groupBy("source_key")
        .agg(*named(source_size="sum(words)"))
        .join(source_weights, "source_key", "left")
        .select(
            "source_key",
            "source_size",
            *named(supply=f"source_size * {max_repeats}", schedule=schedule_sql),
        )
        .select(
            "*",
            *named(
                areas=f"aggregate(sequence(1, size(schedule) - 1), array(0D), {add_trapezoid_sql})"
            ),
        )
        .select(
            "*",
            *named(
                weight="CAST(array_max(areas) / (size(areas) - 1) AS DECIMAL(28, 14))"
            ),
        ),
        "sources",
    )
    return sources.withColumn(
        "target",
        F.least("supply", F.col("weight") * _solve_words_per_weight(sources, share)),
    )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Increase the words per unit of weight until the remaining sources cover the shortfall of the exhausted ones."""
    rate = 0.0
    while True:
        exhausted = F.col("weight") * rate >= F.col("supply")
        total_size, exhausted_supply, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(exhausted, F.col("supply"))),
            F.sum(F.when(~exhausted, F.col("weight"))),
        ).first()
        next_rate = (
            (share * total_size - (exhausted_supply or 0)) / float(active_weight)
            if active_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the position where cumulative demand, which is piecewise quadratic, reaches ``fraction`` of the target."""
    areas = F.col("areas")
    schedule = F.col("schedule")
    target_area = fraction * F.array_max(areas)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = target_area - areas[segment]
    start_weight = schedule[segment]
    end_weight = schedule[segment + 1]
    weight = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * remainder,
            F.lit(0.0),
        )
    )
    return (segment + 2 * remainder / (start_weight + weight)) / (F.size(areas) - 1)
