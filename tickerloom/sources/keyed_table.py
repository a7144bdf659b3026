"""Merge-on-read upserts on plain Parquet.

Each write adds a numbered commit directory, which becomes visible once Spark writes its ``_SUCCESS`` marker.
A failed write therefore has no effect, and the cost of an upsert depends only on its batch size. Reads
deduplicate by key across commits. Nothing is ever deleted; ``superseded`` lists the directories that can be
expired. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    desc,
    expr,
    lit,
)
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tickerloom.operators.keyed import first_per_key
from tickerloom.sources import files

# An upsert triggers compaction when there are more than MAX_FOLDERS live commits, or when the combined size
# of the newer commits reaches both the size of the oldest and MIN_MERGE_BYTES.
MAX_FOLDERS = 16
MIN_MERGE_BYTES = 1 << 30

_FOLDER_NAME = re.compile(r"commit-(\d+)-from-(\d+)")
# Commit numbers start at 1. This ``first`` sentinel marks the empty commit that records a new table's schema and key.
_DEFINITION = 0
_PART = "_part"
# These types round-trip through Python unchanged, regardless of time zone.
_RANGE_TYPES = (StringType, IntegralType, DateType)


def partition_by_bucket(column: str, num_buckets: int = 16) -> str:
    """Return a ``partition`` expression that hash-buckets a key column."""
    return f"pmod(hash({column}), {num_buckets:d})"


def partition_by_month(column: str) -> str:
    """Return a monthly ``partition`` expression, so the cost of a recent batch doesn't grow with table history."""
    return f"100 * year({column}) + month({column})"


class Commit(NamedTuple):
    """A commit directory covering all commits from ``first`` through ``number``."""

    number: int
    first: int


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``.

    Reads keep the row with the highest ``version``, or the lowest with ``keep_earliest``. On ties, or without
    version columns, the last write wins. If ``schema`` is omitted, the schema of the latest write is used, so
    writes may add columns. ``partition`` is an integer SQL expression over key columns and must never change
    for a table. Each value gets a subdirectory, which enables partition pruning on key lookups.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]
    schema: str | None = None
    version: Sequence[str] = ()
    keep_earliest: bool = False
    partition: str | None = None

    @property
    def name(self) -> str:
        """The last path component of the table location."""
        return self.location.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return bool(self._live())

    def has_data(self) -> bool:
        """Return whether anything has been written since the table was created."""
        return any(commit.first != _DEFINITION for commit in self._live())

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty table if it does not exist, marking the key columns in the column metadata."""
        if not self.exists():
            self._commit(self._empty(schema), first=_DEFINITION)

    def last_commit(self) -> int:
        """Return the latest successful commit number, or 0 if there is none."""
        return max((commit.number for commit in self._live()), default=0)

    def read(
        self, only: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one as of an earlier ``last_commit``. Later writes don't affect it.

        ``only`` holds values for a subset of the key columns and filters the read before any shuffle. It must
        include the columns used by ``partition``.
        """
        return self._winners(self._live(as_of), only)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch with at most one row per key and return the written rows. Create the table if needed."""
        written = self._commit(batch)
        self._merge_if_due(self._live())
        return written

    def insert(self, batch: DataFrame) -> DataFrame:
        """Like ``upsert``, but skip keys that already exist. Requires a scan of the stored keys."""
        return self.upsert(
            batch.join(self.read(), list(self.key), "left_anti")
            if self.has_data()
            else batch
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the written rows."""
        return self._commit(rows, first=1)

    def compact(self) -> None:
        """Compact all live commits into one, which can be read without a shuffle."""
        live_commits = self._live()
        if len(live_commits) > 1:
            self._merge(live_commits)

    def superseded(self) -> list[str]:
        """Return the commit directories that the current snapshot no longer references."""
        live_commits = self._live()
        return [
            self._folder(commit)
            for commit in self._folders()
            if live_commits and commit not in live_commits and commit < live_commits[-1]
        ]

    def _folder(self, commit: Commit) -> str:
        return f"{self.location}/commit-{commit.number:08d}-from-{commit.first:08d}"

    def _folders(self) -> list[Commit]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.list_folder(self.spark, self.location)
        )
        return sorted(
            Commit(int(match[1]), int(match[2])) for match in matches if match
        )

    def _live(self, as_of: int | None = None) -> list[Commit]:
        """Return the successful commits that have not been superseded, oldest first."""
        live_commits: list[Commit] = []
        for commit in reversed(
            [
                commit
                for commit in self._folders()
                if as_of is None or commit.number <= as_of
            ]
        ):
            is_needed = not live_commits or (
                commit.number < live_commits[-1].first and commit.first != _DEFINITION
            )
            if is_needed and files.exists(
                self.spark, f"{self._folder(commit)}/_SUCCESS"
            ):
                live_commits.append(commit)
        return live_commits[::-1]

    def _commit(self, rows: DataFrame, first: int | None = None) -> DataFrame:
        number = max((commit.number for commit in self._folders()), default=0) + 1
        commit_dir = self._folder(Commit(number, number if first is None else first))
        if self.schema:
            rows = rows.select(*StructType.fromDDL(self.schema).names)
        # Sort by key so that lookups can skip most of the data using Parquet min/max statistics.
        if self.partition:
            partitioned = rows.withColumn(_PART, expr(self.partition)).hint(
                "rebalance", _PART
            )
            writer = partitioned.sortWithinPartitions(
                _PART, *self.key
            ).write.partitionBy(_PART)
        else:
            writer = rows.sortWithinPartitions(*self.key).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_dir)
        return self._open(commit_dir, rows.schema).drop(_PART)

    def _open(self, commit_dir: str, schema: StructType) -> DataFrame:
        read_schema = (
            StructType([*schema, StructField(_PART, IntegerType())])
            if self.partition
            else schema
        )
        return self.spark.read.schema(read_schema).parquet(commit_dir)

    def _merge_if_due(self, live_commits: Sequence[Commit]) -> None:
        """Compact if needed. To keep small batches cheap, skip the oldest commit until the rest add up to its size."""
        if len(live_commits) > 1:
            base_size, *delta_sizes = [
                files.get_size_bytes(self.spark, self._folder(commit))
                for commit in live_commits
            ]
            if len(live_commits) > MAX_FOLDERS or sum(delta_sizes) >= max(
                base_size, MIN_MERGE_BYTES
            ):
                self._merge(
                    live_commits if sum(delta_sizes) >= base_size else live_commits[1:]
                )

    def _merge(self, commits: Sequence[Commit]) -> None:
        self._commit(self._winners(commits), first=commits[0].first)

    def _winners(
        self, commits: Sequence[Commit], only: DataFrame | None = None
    ) -> DataFrame:
        if not commits:
            return self._empty()
        commit_dirs = [self._folder(commit) for commit in commits]
        schema = (
            StructType.fromDDL(self.schema)
            if self.schema
            else self.spark.read.parquet(commit_dirs[-1]).schema
        )
        commit_dfs = (
            self._open(path, schema).withColumn("_commit", lit(i))
            for i, path in enumerate(commit_dirs)
        )
        rows = reduce(DataFrame.union, commit_dfs)
        if only is not None:
            rows = rows.filter(self._may_hold(only)).join(
                only, only.columns, "left_semi"
            )
        if len(commits) > 1:
            direction = asc_nulls_last if self.keep_earliest else desc
            rows = first_per_key(
                rows, self.key, [*map(direction, self.version), desc("_commit")]
            )
        return rows.drop("_commit", _PART)

    def _may_hold(self, keys: DataFrame) -> Column:
        """Build a pushdown predicate from ``keys`` for partition pruning and Parquet min/max data skipping."""
        range_columns = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, _RANGE_TYPES)
        ]
        partitions, *ranges = keys.select(
            collect_set(expr(self.partition or "0")),
            *(array(F.min(name), F.max(name)) for name in range_columns),
        ).first()
        range_filters = [
            col(name).between(lower, upper)
            for name, (lower, upper) in zip(range_columns, ranges)
        ]
        return reduce(
            and_,
            range_filters,
            col(_PART).isin(partitions) if self.partition else lit(True),
        )

    def _empty(self, schema: StructType | None = None) -> DataFrame:
        if schema is None and self.schema is None:
            raise FileNotFoundError(f"No table at {self.location}")
        columns = [
            expr(f"cast(NULL AS {field.dataType.simpleString()})").alias(
                field.name, metadata={**field.metadata, "key": field.name in self.key}
            )
            for field in schema or StructType.fromDDL(self.schema)
        ]
        return self.spark.range(0).select(*columns).filter("false")
