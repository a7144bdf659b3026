"""Export stored tables to a serving database through any Spark connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerloom.operators.sentiment import as_sentiment_sets
from tickerloom.sources.store import Store

EXPORTS = {
    "posts": lambda store: as_sentiment_sets(store.read_posts(), "title", "selftext"),
    "indicators": lambda store: store.indicators.read(),
    "stocks_info": lambda store: store.wide_profiles["stock"].read(),
    "etfs_info": lambda store: store.wide_profiles["etf"].read(),
}


def export_table(
    spark: SparkSession,
    *,
    store: str,
    table: str,
    connector: str,
    options: Sequence[str] = (),
) -> None:
    """Append a table (posts, indicators, stocks_info or etfs_info) through a connector, with ``name=value`` options.

    A wide-column store treats the append as an upsert on its primary key. Posts are exported with each
    sentiment as a set of strings.
    """
    if table not in EXPORTS:
        raise ValueError(f"table must be one of {tuple(EXPORTS)}, not {table!r}")
    writer_options = dict(option.split("=", 1) for option in options)
    EXPORTS[table](Store(spark, store)).write.format(connector).options(
        **writer_options
    ).mode("append").save()
