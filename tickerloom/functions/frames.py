"""The topic's wire format: a zero magic byte, a four-byte schema id, then a record of Avro strings.

An Avro string is its byte length as a zigzag varint followed by its UTF-8 bytes. Spark's optional Avro
package accepts trailing bytes and invalid UTF-8, so the strings are parsed and validated here instead.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
# A varint stores seven bits per byte. Five bytes fit any valid length; Avro allows padding up to ten.
_LENGTH_BYTES = 5
_VARINT_BYTES = 10


def is_framed(value: str) -> Column:
    """Check whether a message has a complete header that starts with the magic byte."""
    return expr(
        f"length({value}) >= {HEADER_BYTES} AND substring({value}, 1, 1) = X'00'"
    )


def schema_id(value: str) -> Column:
    """Extract the schema id from the header as an unsigned big-endian integer."""
    return expr(f"bigint(conv(hex(substring({value}, 2, 4)), 16, 10))")


def encode_frame(schema: int, columns: Sequence[str]) -> Column:
    """Encode non-null string columns as a framed message with the given schema id."""
    body = ", ".join(
        f"{_encode_varint(f'2L * octet_length({column})')}, binary({column})"
        for column in columns
    )
    return expr(f"concat(X'00{schema & 0xFFFFFFFF:08X}', {body})")


def _encode_varint(number: str) -> str:
    """Build SQL for the shortest varint encoding: low bits first, with the top bit as the continuation flag."""
    big_endian, cases = "0", []
    for index in range(_LENGTH_BYTES):
        remaining = f"shiftright({number}, {7 * index})"
        cases.append(f"WHEN {remaining} < 128 THEN {big_endian} + {remaining}")
        big_endian = f"({big_endian} + 128 + ({remaining} & 127)) * 256"
    return f"unhex(hex(CASE {' '.join(cases)} END))"


def with_decoded_strings(
    messages: DataFrame, value: str, field_names: Sequence[str]
) -> DataFrame:
    """Decode the body into columns ``field_names``. ``well_formed`` is true if it holds exactly these UTF-8 strings."""

    @arrow_udf("array<int>")
    def string_spans(values: pa.Array) -> pa.Array:
        return _string_spans(values, np.full(len(values), len(field_names)))

    field_exprs = [
        f"string(substring({value}, _spans[{2 * index}], _spans[{2 * index + 1}])) AS {name}"
        for index, name in enumerate(field_names)
    ]
    # The generator blocks filter pushdown, which would otherwise run the UDF twice per message.
    record = expr(f"inline(array(struct({', '.join(field_exprs)})))")
    is_valid = " AND ".join(f"is_valid_utf8({name})" for name in field_names)
    return (
        messages.withColumn("_spans", string_spans(value))
        .select(*messages.columns, record)
        .withColumn("well_formed", expr(f"({is_valid}) IS TRUE"))
    )


def with_decoded_string_array(
    messages: DataFrame, value: str, field_count: Column
) -> DataFrame:
    """Like ``with_decoded_strings``, but decode a per-message ``field_count`` into the array column ``strings``."""

    @arrow_udf("array<int>")
    def string_spans(values: pa.Array, counts: pa.Array) -> pa.Array:
        return _string_spans(values, counts.to_numpy())

    starts = "filter(_spans, (_, index) -> index % 2 = 0)"
    strings = f"transform({starts}, (start, index) -> string(substring({value}, start, _spans[2 * index + 1])))"
    return (
        messages.withColumn("_spans", string_spans(value, field_count))
        .selectExpr(*messages.columns, f"explode(array({strings})) AS strings")
        .withColumn(
            "well_formed", expr("forall(strings, text -> is_valid_utf8(text)) IS TRUE")
        )
    )


def _string_spans(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """Return each string's 1-based start and length per message, or null unless they span the body exactly."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    begin, end = offsets[:-1], offsets[1:]
    cursor = begin + HEADER_BYTES
    span_offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    spans = np.empty((span_offsets[-1], 2), np.int32)
    for index in range(counts.max(initial=0)):
        rows = np.flatnonzero(counts > index)
        start, length = _read_lengths(data, cursor[rows], end[rows])
        spans[span_offsets[rows] + index] = np.column_stack(
            (start - begin[rows] + 1, length)
        )
        cursor[rows] = start + length
    return pa.ListArray.from_arrays(
        2 * span_offsets, spans.ravel(), mask=pa.array(cursor != end)
    )


def _read_lengths(
    data: np.ndarray, cursor: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode one length prefix per message, vectorized. On failure the returned cursor is past the message end."""
    next_cursor = end + 1
    zigzag = np.zeros(len(cursor), np.int64)
    active = np.arange(len(cursor))
    for index in range(_VARINT_BYTES):
        active = active[cursor[active] + index < end[active]]
        byte = data[cursor[active] + index].astype(np.int64)
        # Cap the shift so that excess high bits produce an out-of-range length instead of overflowing.
        zigzag[active] |= (byte & 127) << 7 * min(index, _LENGTH_BYTES)
        finished = active[byte < 128]
        active = active[byte >= 128]
        next_cursor[finished] = cursor[finished] + index + 1
    is_negative = zigzag % 2 == 1
    return np.where(is_negative, end + 1, next_cursor), zigzag // 2
