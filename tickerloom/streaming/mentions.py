"""Streaming mention counts and sentiment per ticker, deduplicated using Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, unhex, window
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import utc_day
from tickerloom.operators.attention import title_label_counts
from tickerloom.operators.mentions import explode_mentions
from tickerloom.operators.sentiment import Scorer, score_texts
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.plans.posts import PostEnricher
from tickerloom.runtime import cached
from tickerloom.sources.keyed_table import KeyedTable, partition_by_month
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS
from tickerloom.streaming.feeds import (
    first_deliveries,
    start_batches,
    start_numbered_batches,
)

_SENTIMENT_KEY_COLUMNS = ("ticker", "window_start")
_SENTIMENT_COUNT_COLUMNS = ("headlines", "positive", "negative")


def daily_mentions(store: Store) -> KeyedTable:
    """Return the table of post counts per ticker and UTC day."""
    return store.table(
        "daily_mentions", ["ticker", "day"], "ticker string, day date, posts bigint"
    )


def stream_mention_counts(
    spark: SparkSession,
    *,
    posts: str,
    listing: str,
    store: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily post counts per ticker. A post counts once for each ticker mentioned in any of its fetches."""
    dictionary = SymbolDictionary.from_listing(LISTED_SYMBOLS.read(spark, listing))
    mentions_df = explode_mentions(
        FORUM_POSTS.stream(spark, posts, batch_size), dictionary, "title", "selftext"
    )
    counts_df = (
        first_deliveries(
            mentions_df.select("ticker", utc_day("created_utc").alias("day"), "id")
        )
        .groupBy("ticker", "day")
        .agg(count("*").alias("posts"))
    )
    return start_batches(
        counts_df, daily_mentions(Store(spark, store)).upsert, checkpoint, interval
    )


def _get_sentiment_windows_table(store: Store) -> KeyedTable:
    """Return the table of running counts per ticker and window, with the id of the last batch applied to each row."""
    counts_schema = ", ".join(
        f"{name} bigint" for name in (*_SENTIMENT_COUNT_COLUMNS, "batch_no")
    )
    schema = (
        f"ticker string, window_start timestamp, {counts_schema}, net_sentiment double"
    )
    month_partition = partition_by_month(
        "date_from_unix_date(int(unix_seconds(window_start) DIV 86400))"
    )
    return store.table(
        "mood_windows", _SENTIMENT_KEY_COLUMNS, schema, partition=month_partition
    )


def read_sentiment_windows(store: Store) -> DataFrame:
    """Read headline counts and net sentiment per ticker and sliding window."""
    return _get_sentiment_windows_table(store).read().drop("batch_no")


def stream_mood(
    spark: SparkSession,
    *,
    posts: str,
    listing: str,
    sentiment: str | Scorer,
    store: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain sentiment per ticker over 24-hour windows that slide every six hours.

    An edited title counts as a new headline. New headlines are scored per micro-batch, so any scorer works,
    and added to the stored counts. The table is tied to its checkpoint: a new checkpoint requires a new store.
    """
    enricher = PostEnricher.load(spark, listing, sentiment)
    table = _get_sentiment_windows_table(Store(spark, store))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df, cached(
            _count_by_window(score_texts(df, enricher.scorer, "title"))
        ) as counts_df:
            existing_df = table.read(only=counts_df.select(*_SENTIMENT_KEY_COLUMNS))
            table.upsert(
                counts_df.unionByName(existing_df, allowMissingColumns=True)
                .groupBy(*_SENTIMENT_KEY_COLUMNS)
                .agg(
                    *(F.sum(name).alias(name) for name in _SENTIMENT_COUNT_COLUMNS),
                    F.max("batch_no").alias("last_added"),
                )
                # Skip rows this batch already updated, so a replay doesn't double-count.
                .filter(f"last_added IS DISTINCT FROM {batch_id:d}")
                .selectExpr(
                    "*",
                    f"{batch_id:d}L AS batch_no",
                    "(positive - negative) / headlines AS net_sentiment",
                )
            )

    mentions_df = explode_mentions(
        FORUM_POSTS.stream(spark, posts, batch_size), enricher.dictionary, "title"
    )
    # Deduplicate on a hash of the title to keep the full text out of the state store.
    dedup_keys = ["ticker", "id", "created_utc", "digest"]
    headlines_df = mentions_df.withColumn("digest", unhex(sha2("title", 256))).select(
        *dedup_keys, "title"
    )
    return start_numbered_batches(
        first_deliveries(headlines_df, dedup_keys), process_batch, checkpoint, interval
    )


def _count_by_window(headlines_df: DataFrame) -> DataFrame:
    return (
        headlines_df.groupBy("ticker", window("created_utc", "24 hours", "6 hours"))
        .agg(count("*").alias("headlines"), *title_label_counts("Positive", "Negative"))
        .selectExpr("ticker", "window.start AS window_start", *_SENTIMENT_COUNT_COLUMNS)
    )
