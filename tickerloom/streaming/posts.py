"""Streaming jobs for post ingestion, initial post snapshots and per-author burst detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import HOUR_MICROS, within_time_filter
from tickerloom.operators.keyed import first_per_key
from tickerloom.operators.posts import deduplicate_fetches
from tickerloom.operators.sentiment import Scorer
from tickerloom.plans.posts import PostEnricher, ingest_messages
from tickerloom.runtime import cached, run_together
from tickerloom.sources.keyed_table import KeyedTable, partition_by_bucket
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS
from tickerloom.sources.topic import open_topic
from tickerloom.streaming.feeds import first_deliveries, start_batches

# Session gap: posts by the same author at most 30 minutes apart belong to the same burst.
BURST_GAP_MICROS = HOUR_MICROS // 2


def stream_posts(
    spark: SparkSession,
    *,
    topic: str,
    listing: str,
    sentiment: str | Scorer,
    store: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream topic messages into the posts table, producing the same result as the batch job."""
    tables = Store(spark, store)
    enricher = PostEnricher.load(spark, listing, sentiment)
    messages_df = open_topic(spark, topic).stream(batch_size)
    return start_batches(
        messages_df,
        lambda df: ingest_messages(df, tables, enricher),
        checkpoint,
        interval,
    )


def first_states(store: Store) -> KeyedTable:
    """Return the table holding the earliest fetched snapshot of each post."""
    schema = "id string, fetched_at timestamp, created_utc timestamp, title string, author string, score int"
    return store.table(
        "first_states", ["id"], schema, version=["fetched_at"], keep_earliest=True
    )


def late_fetches(store: Store) -> KeyedTable:
    """Return the table of fetches made more than a day after the post was created."""
    return store.table("late_fetches", ["id", "fetched_at"], FORUM_POSTS.schema)


def stream_first_states(
    spark: SparkSession,
    *,
    posts: str,
    store: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each post's earliest fetch within a day of its creation, regardless of arrival order.

    Fetches made after the first day are routed to ``late_fetches``.
    """
    tables = Store(spark, store)

    def process_batch(batch_df: DataFrame) -> None:
        run_together(
            spark,
            lambda: first_states(tables).upsert(
                first_per_key(batch_df.filter("on_time"), ["id"], ["fetched_at"])
            ),
            lambda: late_fetches(tables).upsert(
                deduplicate_fetches(batch_df.filter("NOT on_time"))
            ),
        )

    is_on_time = within_time_filter("created_utc", "fetched_at", "day")
    fetches_df = FORUM_POSTS.stream(spark, posts, batch_size).withColumn(
        "on_time", is_on_time
    )
    return start_batches(fetches_df, process_batch, checkpoint, interval)


def _get_author_activity_table(store: Store) -> KeyedTable:
    """Return the activity table, with one row per author and 30-minute slot that contains posts.

    The first slot of each burst also stores the ``burst`` summary. A late post can merge two bursts or move
    a burst's start, but it never deletes a slot, so upserts are sufficient.
    """
    stats_schema = "first_post timestamp, last_post timestamp, posts bigint"
    schema = f"author string, slot bigint, {stats_schema}, burst struct<{stats_schema}>"
    return store.table(
        "author_bursts",
        ["author", "slot"],
        schema,
        partition=partition_by_bucket("author"),
    )


def read_bursts(store: Store, min_posts: int = 2) -> DataFrame:
    """Read bursts with at least ``min_posts`` posts, including those still in progress."""
    return (
        _get_author_activity_table(store)
        .read()
        .filter(f"burst.posts >= {min_posts:d}")
        .select("author", "burst.*")
    )


def stream_bursts(
    spark: SparkSession,
    *,
    posts: str,
    store: str,
    checkpoint: str,
    batch_size: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of bursts by sessionizing each author's posts with a maximum gap of 30 minutes.

    Posts in the same 30-minute slot always share a burst, so they are pre-aggregated per slot. Sessionization
    then processes at most 48 rows per author and day, even under skew such as a bot writing a third of all posts.
    """
    activity_table = _get_author_activity_table(Store(spark, store))
    authored_posts_df = FORUM_POSTS.stream(spark, posts, batch_size).filter(
        "author IS NOT NULL"
    )
    slots_df = (
        first_deliveries(authored_posts_df.select("author", "id", "created_utc"))
        .groupBy(
            "author",
            expr(f"floor(unix_micros(created_utc) / {BURST_GAP_MICROS}) AS slot"),
        )
        .agg(
            F.min("created_utc").alias("first_post"),
            F.max("created_utc").alias("last_post"),
            count("*").alias("posts"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            existing_df = activity_table.read(
                only=updates_df.select("author").distinct()
            )
            activity_table.upsert(_recompute_bursts(existing_df, updates_df))

    return start_batches(slots_df, process_batch, checkpoint, interval)


def _recompute_bursts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the slots to upsert: new or updated slots, plus existing slots whose burst summary changed."""
    author_window = "OVER (PARTITION BY author ORDER BY slot)"
    burst_window = "OVER (PARTITION BY author, burst_no)"
    gap_expr = f"unix_micros(first_post) - unix_micros(lag(last_post) {author_window})"
    burst_expr = f"struct(first_post, max(last_post) {burst_window} AS last_post, sum(posts) {burst_window} AS posts)"
    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        updates_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return (
        first_per_key(
            combined_df.repartition("author"), ["author", "slot"], [desc("is_new")]
        )
        .selectExpr(
            "* EXCEPT (burst)",
            "burst AS was",
            f"nvl({gap_expr} > {BURST_GAP_MICROS}, true) AS starts",
        )
        .selectExpr("*", f"count_if(starts) {author_window} AS burst_no")
        .selectExpr("*", f"IF(starts, {burst_expr}, NULL) AS burst")
        .filter("is_new OR burst IS DISTINCT FROM was")
    )
