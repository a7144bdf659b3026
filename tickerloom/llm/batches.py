"""Helpers that apply Arrow functions to size-bounded slices of text and add the results to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.arrays import sizes_to_offsets, is_run_start

# Target bytes of text per slice. A slice's intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20

Columns = tuple[np.ndarray | pa.Array | list, ...]


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices with about ``target_bytes`` of text each. A single text is never split."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = np.append(
        np.flatnonzero(is_run_start(byte_offsets // target_bytes)), len(texts)
    )
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the given columns as ``id`` and ``text``, dropping rows with a null id."""
    return df.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    ).dropna(subset="id")


def flat_map_texts(
    texts: DataFrame,
    function: Callable[..., Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``function`` over slices of ``select_id_and_text`` output, passing ids, texts and any extra columns."""
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], slice_bytes):
                ids, *other_columns = batch[row_slice].columns
                yield pa.record_batch(
                    list(function(ids.to_numpy(), *other_columns)), schema=schema
                )

    return texts.mapInArrow(apply, ddl)


def with_text_results(
    df: DataFrame,
    function: Callable[..., Columns],
    ddl: str,
    text_column: str | Column,
    *extra_columns: str | Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of ``text_column`` and ``extra_columns``, adding its per-row results as columns."""
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch.field(0), slice_bytes):
                yield pa.record_batch(
                    list(function(*batch[row_slice].flatten())), schema=schema
                ).to_struct_array()

    results = arrow_udf(apply, StructType.fromDDL(ddl))(
        struct(text_column, *extra_columns)
    )
    # Wrap the UDF in a generator so it runs only once, even if a downstream filter reads one of its columns.
    exploded = df.select(
        "*", explode(array(results)).alias(name := unique_column_name(df))
    )
    return exploded.withColumns(
        {field: col(name)[field] for field in schema.names}
    ).drop(name)


def unique_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_results(df: DataFrame, id_column: str, results: DataFrame) -> DataFrame:
    """Left join the non-id columns of ``results``, which must be unique on ``id``. Unmatched rows get nulls."""
    name = unique_column_name(df)
    joined = df.join(
        results.select(struct("*").alias(name)),
        col(id_column) == col(name)["id"],
        "left",
    )
    return joined.withColumns(
        {field: col(name)[field] for field in results.columns if field != "id"}
    ).drop(name)
