"""Vectorized parsing of a partition's CSV records into typed Arrow batches, following ``sources.csv_format``."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is a safe sentinel for field-delimiting commas.
_FIELD_TERMINATOR = b"\xff"


class RecordLayout(NamedTuple):
    """A table's schema, allowed field counts, and regexes for fast-path (``plain``) and well-formed (``sound``) records."""

    table: str
    schema: pa.Schema
    widths: str
    plain: str
    sound: str


def typed_batches(
    layout: RecordLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse a partition of ``csv_records`` into typed batches. Raise ``ValueError`` on an invalid record."""
    for batch in _filter_data_records(batches):
        records = batch["record"].view(pa.binary())
        use_fast_path = pc.all(pc.match_substring_regex(records, layout.plain)).as_py()
        if (
            not use_fast_path
            and (
                invalid_index := pc.index(
                    pc.match_substring_regex(records, layout.sound), False
                ).as_py()
            )
            >= 0
        ):
            file = batch["file"][invalid_index].as_py()
            record = batch["record"][invalid_index].as_py()
            raise ValueError(
                f"{file} has a record that is not {layout.widths} soundly quoted fields: {record[:200]}"
            )
        columns = [
            _parse_column(
                f"{layout.table}.{column.name}", column, fields, use_fast_path
            )
            for column, fields in zip(
                layout.schema, _split_fields(records, len(layout.schema))
            )
        ]
        yield pa.RecordBatch.from_arrays(columns, layout.schema.names)


def _filter_data_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches with header rows and blank lines removed."""
    seen_files = set()
    for batch in batches:
        is_data = batch["record"].is_valid().to_numpy(zero_copy_only=False)
        leading_indices = np.flatnonzero(
            batch["is_leading"].to_numpy(zero_copy_only=False)
        )
        file_runs = pc.run_end_encode(batch["file"].filter(batch["is_leading"]))
        for file, start in zip(
            file_runs.values.to_pylist(), [0, *file_runs.run_ends.to_pylist()]
        ):
            is_data[leading_indices[start]] &= file in seen_files
            seen_files.add(file)
        if is_data.any():
            decoded_batch = pa.record_batch(
                {
                    "file": batch["file"],
                    "record": _replace_invalid_utf8(batch["record"].cast(pa.string())),
                }
            )
            yield decoded_batch if is_data.all() else decoded_batch.filter(is_data)


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_values = texts.view(pa.binary()).to_pylist()
        return pa.array(
            [value and value.decode(errors="replace") for value in raw_values],
            pa.string(),
        )
    return texts


def _split_fields(records: pa.Array, width: int) -> Iterator[pa.Array]:
    """Split well-formed records into one array per column, preserving quotes. Missing trailing fields are null."""
    offsets = np.frombuffer(
        records.buffers()[1], np.int32, len(records) + 1, 4 * records.offset
    )
    data = np.frombuffer(records.buffers()[2], np.uint8)[
        offsets[0] : offsets[-1]
    ].copy()
    commas = np.flatnonzero(data == ord(","))
    quotes = np.flatnonzero(data == ord('"'))
    quotes_before = np.bincount(
        np.searchsorted(commas, quotes), minlength=len(commas) + 1
    )[:-1].cumsum()
    data[commas[quotes_before & 1 == 0]] = ord(_FIELD_TERMINATOR)
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)]
    split_records = pc.split_pattern(
        pa.Array.from_buffers(pa.binary(), len(records), buffers), _FIELD_TERMINATOR
    )
    fields = split_records.values.view(pa.string())
    row_offsets = split_records.offsets.to_numpy()
    for column_index in range(width):
        field_indices = row_offsets[:-1] + column_index
        is_missing = field_indices >= row_offsets[1:]
        yield fields.take(
            pa.array(field_indices, mask=is_missing if is_missing.any() else None)
        )


def _parse_column(
    name: str, column: pa.Field, fields: pa.Array, use_fast_path: bool
) -> pa.Array:
    """Unquote a column's fields and cast them to its type.

    Empty fields are treated as null, except that a quoted one is an empty string in a non-nullable string column.
    """
    texts = fields
    is_quoted = pc.starts_with(fields, '"')
    is_string = pa.types.is_string(column.type)
    if is_quoted.true_count:
        unquoted = pc.binary_slice(
            fields.filter(is_quoted).view(pa.binary()), 1, -1
        ).view(pa.string())
        texts = pc.replace_with_mask(
            fields, is_quoted, pc.replace_substring(unquoted, '""', '"')
        )
    is_empty = pc.equal(
        pc.binary_length(fields if is_string and not column.nullable else texts), 0
    )
    if is_empty.true_count:
        if not column.nullable:
            raise ValueError(f"{name} must not be empty")
        texts = pc.if_else(is_empty, None, texts)
    return (
        texts.cast(column.type)
        if is_string or use_fast_path
        else _parse_numbers(name, texts, column.type)
    )


def _parse_numbers(name: str, texts: pa.Array, number_type: pa.DataType) -> pa.Array:
    """Cast strings to ``number_type``. Raise ``ValueError`` unless all use plain notation and fit without rounding."""
    if is_decimal := pa.types.is_decimal(number_type):
        precision = number_type.precision
        scale = number_type.scale
        type_name = f"decimal({precision},{scale})"
        pattern = (
            rf"\A(-?)0*([0-9]{{1,{precision - scale}}})(?:(\.[0-9]{{1,{scale}}})0*)?\z"
        )
    else:
        type_name = "int" if number_type == pa.int32() else "bigint"
        pattern = r"\A(-?)0*([0-9]{1,19})()\z"

    def raise_if_invalid(is_valid: pa.Array) -> None:
        if is_valid.false_count:
            raise ValueError(
                f"{name} is not a valid {type_name}: {texts[pc.index(is_valid, False).as_py()]}"
            )

    raise_if_invalid(pc.match_substring_regex(texts, pattern))
    numbers = pc.replace_substring_regex(texts, pattern, r"\1\2\3")
    if not is_decimal:
        numbers = numbers.cast(pa.decimal128(19, 0))
        limit = pa.scalar(2 ** (number_type.bit_width - 1), pa.uint64()).cast(
            pa.decimal128(20, 0)
        )
        raise_if_invalid(
            pc.and_(
                pc.greater_equal(numbers, pc.negate(limit)), pc.less(numbers, limit)
            )
        )
    return numbers.cast(number_type)
