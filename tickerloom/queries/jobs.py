"""Reports that run each batch job once against an empty store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.daily import run_daily
from tickerloom.plans.dashboard import HOLIDAYS, publish_dashboard, serve_page
from tickerloom.plans.incremental import consume
from tickerloom.plans.listing import load_listing, refresh_listing
from tickerloom.plans.posts import PostEnricher, backfill_posts, run_posts_job
from tickerloom.plans.prices import run_statistics_job
from tickerloom.plans.produce import produce_posts
from tickerloom.plans.setup import set_up_store
from tickerloom.plans.stocks import run_stocks_job, run_ticker_info_job
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.listing import write_listing_csv
from tickerloom.sources.tables import (
    FACT_LABELS,
    FORUM_POSTS,
    LISTED_SYMBOLS,
    POST_LOG,
    PRICE_BARS,
    SCHEMA_VERSIONS,
    SENTIMENT_WORDS,
    TICKER_PROFILES,
)
from tickerloom.sources.topic import FileTopic

INCREMENT_ENDS = (datetime(2024, 7, 1, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC))
LISTING_DAYS = (date(2020, 1, 1), date(2025, 1, 1))


def store_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the posts, stock and ETF tables and return their column definitions."""
    return set_up_store(
        spark,
        store=new_scratch_location(spark, "store"),
        profiles=TICKER_PROFILES.location(data_dir),
    )


def posts_produce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce each poll's posts from the preceding 24 hours to a new topic and return the messages."""
    topic = FileTopic(spark, new_scratch_location(spark, "topic"))
    produce_posts(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        registry=SCHEMA_VERSIONS.location(data_dir),
        topic=topic.location,
    )
    return topic.read_with_posts().selectExpr(
        "id",
        "msg_time AS fetched_at",
        "msg_key",
        "msg_value",
        "msg_partition",
        "msg_offset",
    )


def posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic and return the posts table."""
    return run_posts_job(
        spark,
        topic=POST_LOG.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        sentiment=SENTIMENT_WORDS.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )


def posts_incremental_job(
    spark: SparkSession, data_dir: str, ends: Sequence[datetime] = INCREMENT_ENDS
) -> DataFrame:
    """Consume the topic up to each cutoff in ``ends``, then to the end, and return per-run metrics."""
    store = inputs.create_scratch_store(spark)
    enricher = PostEnricher(
        inputs.dictionary(spark, data_dir),
        inputs.load_word_list_scorer(spark, data_dir),
    )
    for cutoff in (*ends, None):
        consume(FileTopic(spark, POST_LOG.location(data_dir)), store, enricher, cutoff)
    return store.consumer_runs.read().drop("next_offsets", "posts_commit")


def ticker_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile of each mentioned ticker and return its load status."""
    return run_ticker_info_job(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        profiles=TICKER_PROFILES.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )


def stocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table from the last 12 months of bars for each mentioned ticker."""
    return run_stocks_job(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        bars=PRICE_BARS.location(data_dir),
        profiles=TICKER_PROFILES.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )


def price_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's highest and lowest close by year, month and week."""
    return run_statistics_job(
        spark,
        bars=PRICE_BARS.location(data_dir),
        output=new_scratch_location(spark, "statistics"),
    )


def _publish_from_polls(
    spark: SparkSession, data_dir: str, output: str, hidden_dates: Sequence[str] = ()
) -> DataFrame:
    store_path = new_scratch_location(spark, "store")
    backfill_posts(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        sentiment=SENTIMENT_WORDS.location(data_dir),
        store=store_path,
    )
    run_stocks_job(
        spark,
        bars=PRICE_BARS.location(data_dir),
        profiles=TICKER_PROFILES.location(data_dir),
        store=store_path,
    )
    labels_path = FACT_LABELS.location(data_dir)
    return publish_dashboard(
        spark,
        store=store_path,
        labels=labels_path,
        output=output,
        hidden_dates=hidden_dates,
    )


def dashboard_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a store from the polled posts, publish the dashboard and return its page index."""
    return _publish_from_polls(
        spark, data_dir, new_scratch_location(spark, "dashboard")
    )


def ticker_page(
    spark: SparkSession,
    data_dir: str,
    ticker: str = "ZORQ",
    hidden_dates: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Publish the dashboard and return one ticker's page, excluding holidays from its charts by default."""
    _publish_from_polls(
        spark,
        data_dir,
        output_path := new_scratch_location(spark, "dashboard"),
        hidden_dates,
    )
    return serve_page(spark, output=output_path, ticker=ticker)


def listing_refresh_job(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = LISTING_DAYS
) -> DataFrame:
    """Refresh the listing to a later as-of date and return the cashtag changes for the stored posts."""
    csv_path = new_scratch_location(spark, "listing")
    store_path = new_scratch_location(spark, "store")
    write_listing_csv(LISTED_SYMBOLS.load(spark, data_dir), csv_path)
    load_listing(spark, csv=csv_path, store=store_path, as_of=days[0])
    run_posts_job(
        spark,
        topic=POST_LOG.location(data_dir),
        sentiment=SENTIMENT_WORDS.location(data_dir),
        store=store_path,
    )
    return refresh_listing(spark, csv=csv_path, store=store_path, as_of=days[1])


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on a copy of the existing topic and return its report."""
    topic = FileTopic(spark, new_scratch_location(spark, "topic"))
    topic.restore(POST_LOG.load(spark, data_dir))
    return run_daily(
        spark,
        data_dir=data_dir,
        topic=topic.location,
        store=new_scratch_location(spark, "store"),
    )
