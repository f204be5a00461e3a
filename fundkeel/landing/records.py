"""Read CSV records in parallel, including multiline records with line breaks in quoted values.

A line break ends a record if and only if an even number of double quotes precedes it in the file, so files can be read
as plain text in splits. The few lines with an odd number of quotes mark the start and end of multiline records, and only
the lines in those ranges are shuffled for reassembly. In a file without such lines, each line is one record.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.operators.running import running_window
from fundkeel.sources.files import spooled

# Unbalanced quotes are tracked per page of this many lines, so each line only scans a short list.
PAGE_LINES = 4_096

# Cap the record size, since two stray quotes far apart would merge everything between them into one record.
MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEYS = ["file", "split"]
_PAGE_KEYS = [*_SPLIT_KEYS, "page"]

_HAS_UNBALANCED_QUOTES = """contains(line, '"') AND (octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
_VALIDATED_LINE = f"if({_HAS_UNBALANCED_QUOTES}, raise_error(file || ' has a line that is no whole record'), line)"
_TRIMMED_RECORD = (
    r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
)


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files at ``path`` that have a line break inside quotes. Requires a full scan."""
    return [
        row.file
        for row in _read_lines(spark, path)
        .filter(_HAS_UNBALANCED_QUOTES)
        .select("file")
        .distinct()
        .collect()
    ]


@contextmanager
def csv_records(
    spark: SparkSession, path: str, with_breaks: Sequence[str] | None = None
) -> Iterator[DataFrame]:
    """Read a CSV file or folder as ``file``, ``is_leading`` and ``record``, valid only inside the ``with`` block.

    Supports LF and CRLF. Each record's trailing line ending is stripped; line breaks inside quotes are preserved.
    Blank lines between records become null. An unclosed quote fails the read.

    A file's leading records are in a single partition in file order, starting with the header.

    Pass the multiline files as ``with_breaks`` to skip the ``find_multiline_files`` scan. Omitting one fails the read.
    """
    if with_breaks is None:
        with_breaks = find_multiline_files(spark, path)
    lines = _read_lines(spark, path)
    is_multiline_file = F.col("file").isin(*with_breaks)
    records = lines.filter(~is_multiline_file).selectExpr(
        "file", "split = 0 AS is_leading", f"{_VALIDATED_LINE} AS record"
    )
    with ExitStack() as stack:
        if with_breaks:
            records = records.union(
                stack.enter_context(
                    _reassemble_multiline_records(lines.filter(is_multiline_file))
                )
            )
        yield records.select(
            "file",
            "is_leading",
            *named(record=rf"if(record IN ('', '\r'), NULL, {_TRIMMED_RECORD})"),
        )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        *named(
            file="_metadata.file_path", split="_metadata.file_block_start", line="value"
        )
    )


@contextmanager
def _reassemble_multiline_records(lines: DataFrame) -> Iterator[DataFrame]:
    # Line IDs depend on how the files are split, so materialize them before any downstream use.
    numbered_lines = lines.select(
        "*",
        *named(place="monotonically_increasing_id()", is_odd=_HAS_UNBALANCED_QUOTES),
    )
    with spooled(
        numbered_lines.selectExpr("*", f"place DIV {PAGE_LINES} AS page")
    ) as materialized_lines:
        with spooled(_find_header_or_multiline_pages(materialized_lines)) as pages:
            yield _assemble_records(materialized_lines.join(pages, _PAGE_KEYS, "left"))


def _find_header_or_multiline_pages(lines: DataFrame) -> DataFrame:
    """Return pages containing a header or part of a multiline record. Per-file windows process one row per split."""
    unbalanced_line_ids = "collect_list(place) FILTER (WHERE is_odd)"
    pages = lines.groupBy(*_PAGE_KEYS).agg(
        *named(first="min(place)", odd_places=unbalanced_line_ids)
    )
    has_balanced_quotes = "sum(odd) OVER (PARTITION BY file) % 2 = 0"
    splits = (
        pages.groupBy(*_SPLIT_KEYS)
        .agg(
            *named(
                odd="sum(size(odd_places))",
                header_place="if(split = 0, min(first), NULL)",
            )
        )
        .select(
            "*",
            *named(
                in_earlier_splits=f"sum(odd) {running_window(['file'], 'split')} - odd",
                is_closed=has_balanced_quotes,
            ),
        )
        .filter(
            "assert_true(is_closed, file || ' has a quote that is never closed') IS NULL"
        )
    )
    prior_unbalanced_count = f"in_earlier_splits + sum(size(odd_places)) {running_window(_SPLIT_KEYS, 'page')} - size(odd_places)"
    return (
        pages.join(splits, _SPLIT_KEYS)
        .select(
            *_PAGE_KEYS,
            "odd_places",
            "header_place",
            *named(odd_before=prior_unbalanced_count),
        )
        .filter(
            f"size(odd_places) > 0 OR odd_before % 2 = 1 OR header_place DIV {PAGE_LINES} = page"
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    prior_unbalanced_count = (
        "coalesce(odd_before + size(filter(odd_places, other -> other < place)), 0)"
    )
    annotated_lines = lines.select(
        "*", *named(before=prior_unbalanced_count, is_header="place <=> header_place")
    )
    is_multiline = "is_odd OR before % 2 = 1"
    single_line_records = annotated_lines.filter(f"NOT ({is_multiline})").selectExpr(
        "file", "is_header", "line AS record"
    )
    multiline_records = (
        annotated_lines.filter(is_multiline)
        .selectExpr("*", "before DIV 2 AS span")
        .selectExpr(
            "*", "sum(octet_length(line) + 1) OVER (PARTITION BY file, span) AS bytes"
        )
        .filter(
            f"assert_true(bytes <= {MAX_RECORD_BYTES}, file || ' has an overlong quoted value') IS NULL"
        )
        .groupBy("file", "span")
        .agg(
            *named(
                is_header="any(is_header)",
                parts="sort_array(collect_list(struct(split, place, line)))",
            )
        )
        .selectExpr("file", "is_header", r"array_join(parts.line, '\n') AS record")
    )
    return single_line_records.union(multiline_records)
