"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.llm.batches import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !!",
    "naïve 日本語\u00a0text 🙂\r\nsecond\x0bline\x00",
]
# Names that collide with the operators' internal or output columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "count",
    "bucket",
    "start",
    "rule",
    "score",
    "_result",
    "_spans",
    "_verdict",
    "row",
    "odd.name",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the given schema and three partitions."""
    names = (fields := arrow_schema(schema)).names
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows], fields)
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, each set to the sentinel value ``"mine"``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def preserves_conflicting_columns(rows: list[dict], *excluded: str) -> bool:
    """Return whether all conflicting columns except ``excluded`` still hold the sentinel value."""
    return all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )


def words(count: int, seed: int, vocab_size: int = 100_000) -> list[str]:
    """Generate ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(count: int, seed: int, vocab_size: int = 100_000) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(count, seed, vocab_size))


def brute_force_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest ID in its connected component by brute force."""
    components = {node: node for node in node_ids}
    for src, dst in edges:
        if (endpoint_labels := {components[src], components[dst]}) != {components[src]}:
            components = {
                node: min(endpoint_labels) if label in endpoint_labels else label
                for node, label in components.items()
            }
    return components
