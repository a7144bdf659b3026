"""Skew-resistant ranking, deduplication and running aggregates by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc, lit, spark_partition_id

from tickerloom.runtime import materialize, get_shuffle_partitions

SortOrder = Sequence[str | Column]


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, ranked from 1.

    Spark applies the limit map-side, so a hot key sends few rows through the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(
        f"{rank_column} <= {limit:d}"
    )


def first_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the entire first row for each key, including null values."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key, as ordered by ``version_columns``."""
    return first_per_key(rows, key, [desc(column) for column in version_columns])


def with_sums_before(
    rows: DataFrame, key: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add each named value's running sum over the key's preceding rows (0 for the first row). ``key`` may be empty."""
    return _with_running_aggregate(rows, key, order, values, F.sum).fillna(
        0, list(values)
    )


def with_preceding_max(
    rows: DataFrame, key: Sequence[str], order: SortOrder, **values: Column
) -> DataFrame:
    """Add each named value's running maximum over the key's preceding rows (null if there is no preceding value)."""
    return _with_running_aggregate(rows, key, order, values, F.max)


def _with_running_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    values: dict[str, Column],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate over each key's preceding rows without sending all of a hot key's rows to one task.

    Rows are range-partitioned into slices of similar size. Within each slice, every key is prefixed with a
    carry-in row holding the aggregate of its earlier slices, so a window within the slice gives the full result.
    The only window that spans an entire key processes one row per slice.
    """

    def aggregate_preceding(
        partition_by: Sequence[str], *order_by: str | Column
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_func(name).over(window) for name in values}

    if not key:
        rows = rows.withColumn("_all", lit(0))
        key = ["_all"]
    sliced_rows = assign_range_slices(rows.withColumns(values), [*key, *order])
    slice_key = [*key, "_slice"]
    slice_aggregates = sliced_rows.groupBy(*slice_key).agg(
        *(agg_func(name).alias(name) for name in values)
    )
    carry_in_rows = slice_aggregates.withColumns(aggregate_preceding(key, "_slice"))
    return (
        repartition_by_slice(
            sliced_rows.withColumn("_real", lit(True)).unionByName(
                carry_in_rows, allowMissingColumns=True
            )
        )
        .withColumns(aggregate_preceding(slice_key, asc_nulls_first("_real"), *order))
        .filter("_real")
        .drop("_all", "_slice", "_real")
    )


def assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows into slices of similar size and add the partition ID as ``_slice``.

    Range boundaries are sampled and may change on recomputation, so the result is materialized before use.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )


def repartition_by_slice(sliced_rows: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows. Hashing would give some tasks several slices and others none."""
    return sliced_rows.repartitionById(
        get_shuffle_partitions(sliced_rows.sparkSession), "_slice"
    )
