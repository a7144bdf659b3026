"""Slowly changing dimension (SCD Type 2) history for values that upserts would overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from tickerloom.operators.keyed import assign_range_slices, repartition_by_slice
from tickerloom.runtime import broadcast_if_small, materialize

# Keys with more rows than this are treated as skewed and split across tasks.
MAX_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class VersionHistoryBuilder:
    """Collapses each key's consecutive observations with equal ``tracked`` values into one row per version.

    ``order`` starts with the observation timestamp; rows with the same key and order values are duplicates.
    The result has the key, ``version`` (1-based), ``valid_from``, ``valid_to`` (null for the current
    version), ``observations``, the tracked columns, and the ``last`` columns of the version's last row.
    """

    key: Sequence[str]
    order: Sequence[str]
    tracked: Sequence[str]
    last: Sequence[str] = ()
    max_rows_per_task: int = MAX_ROWS_PER_TASK

    def __call__(self, observations: DataFrame) -> DataFrame:
        """Build the history, counting rows per key to find and split skewed keys. Other keys need one shuffle."""
        key_cols = list(self.key)
        df = observations.select(
            *key_cols, *self.order, *self.last, struct(*self.tracked).alias("_state")
        )
        skewed_keys = materialize(
            df.groupBy(*key_cols)
            .count()
            .filter(col("count") > self.max_rows_per_task)
            .drop("count")
        )
        num_skewed_keys = skewed_keys.count()
        if not num_skewed_keys:
            versions = self._whole(df)
        else:
            skewed_keys = broadcast_if_small(skewed_keys, num_skewed_keys)
            versions = self._whole(df.join(skewed_keys, key_cols, "left_anti"))
            versions = versions.unionByName(
                self._stitched(df.join(skewed_keys, key_cols, "left_semi"))
            )
        return versions.select(
            *key_cols,
            "version",
            "valid_from",
            "valid_to",
            "observations",
            "_state.*",
            *self.last,
        )

    def _whole(self, df: DataFrame) -> DataFrame:
        return self._runs(
            df.repartition(*self.key).dropDuplicates([*self.key, *self.order]), self.key
        )

    def _runs(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Compute the versions within each window partition. Each partition is processed by a single task."""
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return (
            df.select(
                "*",
                lag("_state").over(window).alias("_previous"),
                lead(self.order[0]).over(window).alias("_next_time"),
                row_number().over(window).alias("_row"),
            )
            .withColumn(
                "version",
                expr("count_if(_state IS DISTINCT FROM _previous)")
                .over(window)
                .cast("int"),
            )
            .groupBy(*partition_cols, "version")
            .agg(
                F.min(self.order[0]).alias("valid_from"),
                max_by("_next_time", "_row").alias("valid_to"),
                count("*").alias("observations"),
                any_value("_state").alias("_state"),
                *(max_by(column, "_row").alias(column) for column in self.last),
            )
        )

    def _stitched(self, df: DataFrame) -> DataFrame:
        """Compute versions in evenly sized range slices, then renumber them and merge those that span slices."""
        deduplicated = df.dropDuplicates([*self.key, *self.order])
        slice_versions = self._runs(
            repartition_by_slice(
                assign_range_slices(deduplicated, [*self.key, *self.order])
            ),
            [*self.key, "_slice"],
        )
        return (
            slice_versions.join(
                self._slice_links(slice_versions), [*self.key, "_slice"]
            )
            .groupBy(*self.key, expr("int(_versions_before + version) AS version"))
            .agg(
                F.min("valid_from").alias("valid_from"),
                expr("max_by(nvl(valid_to, _next_slice_from), _slice) AS valid_to"),
                F.sum("observations").alias("observations"),
                any_value("_state").alias("_state"),
                *(max_by(column, "_slice").alias(column) for column in self.last),
            )
        )

    def _slice_links(self, slice_versions: DataFrame) -> DataFrame:
        """Return the version number offset and the next slice's start time for each key and slice."""
        slice_window = Window.partitionBy(*self.key).orderBy("_slice")
        continues_previous = (
            col("_first").eqNullSafe(lag("_last").over(slice_window)).cast("int")
        )
        return (
            slice_versions.groupBy(*self.key, "_slice")
            .agg(
                count("*").alias("_runs"),
                F.min("valid_from").alias("_from"),
                min_by("_state", "version").alias("_first"),
                max_by("_state", "version").alias("_last"),
            )
            .withColumn("_started", col("_runs") - continues_previous)
            .select(
                *self.key,
                "_slice",
                (F.sum("_started").over(slice_window) - col("_runs")).alias(
                    "_versions_before"
                ),
                lead("_from").over(slice_window).alias("_next_slice_from"),
            )
        )
