"""The daily pipeline: runs the setup, produce, posts and stocks stages."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickerloom.operators.attention import title_label_counts
from tickerloom.operators.indicators import get_latest_rows
from tickerloom.operators.mentions import explode_cashtags
from tickerloom.operators.profiles import resolve_symbol_kinds
from tickerloom.plans.incremental import run_posts_increment
from tickerloom.plans.posts import run_posts_job
from tickerloom.plans.produce import produce_posts
from tickerloom.plans.setup import create_tables
from tickerloom.plans.stocks import run_stocks_job
from tickerloom.runtime import materialize_as_parquet
from tickerloom.sources import files, tables
from tickerloom.sources.store import Store
from tickerloom.sources.topic import open_topic

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    *,
    data_dir: str,
    topic: str,
    store: str,
    run_id: str | None = None,
    incremental: bool = False,
    retries: int = 5,
    retry_seconds: float = 10.0,
) -> DataFrame:
    """Run all stages in order over a folder of input tables, and return a per-ticker report.

    Each stage writes a completion marker under ``run_id``, so rerunning with the same id resumes the run.
    Without an id, the last run is resumed if it is incomplete; otherwise a new one starts. Every stage is
    idempotent, which also makes retries safe. Only new input files are sent to the topic.
    Unless the run is ``incremental``, the whole topic is read so that listing changes apply to old posts.
    """
    table_store = Store(spark, store)
    paths = {table.name: table.location(data_dir) for table in tables.INPUT_TABLES}

    def run_setup() -> None:
        open_topic(spark, topic).create()
        create_tables(table_store, tables.TICKER_PROFILES.load(spark, data_dir))

    @cache
    def get_ticker_sentiment() -> DataFrame:
        """Aggregate the completed posts table once for both the stocks job and the report."""
        return materialize_as_parquet(_aggregate_ticker_sentiment(table_store))

    posts_job = run_posts_increment if incremental else run_posts_job
    stages = {
        "setup": run_setup,
        "produce": lambda: produce_posts(
            spark,
            posts=paths["forum_posts"],
            registry=paths["schema_versions"],
            topic=topic,
            store=store,
        ),
        "posts": lambda: posts_job(
            spark,
            topic=topic,
            listing=paths["listed_symbols"],
            sentiment=paths["sentiment_words"],
            store=store,
        ),
        "stocks": lambda: run_stocks_job(
            spark,
            mentioned=get_ticker_sentiment(),
            bars=paths["price_bars"],
            profiles=paths["ticker_profiles"],
            store=store,
        ),
    }
    marker_dir = (
        f"{store}/runs/{run_id}"
        if run_id
        else _resolve_run_folder(spark, f"{store}/numbered_runs", set(stages))
    )
    for name, stage in stages.items():
        if files.exists(spark, f"{marker_dir}/{name}"):
            log.info("Stage %s is already done", name)
        else:
            _run_with_retries(name, stage, retries, retry_seconds)
            files.touch(spark, f"{marker_dir}/{name}")
    return build_ticker_report(table_store, get_ticker_sentiment())


def _resolve_run_folder(spark: SparkSession, runs: str, stages: set[str]) -> str:
    """Return the marker folder of the last run if it is incomplete, otherwise that of the next run."""
    last_run = max(map(int, files.list_folder(spark, runs)), default=1)
    is_complete = stages <= set(files.list_folder(spark, f"{runs}/{last_run}"))
    return f"{runs}/{last_run + is_complete}"


def _run_with_retries(
    name: str, stage: Callable[[], object], retries: int, retry_seconds: float
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            stage()
            return
        except Exception:
            if not retries_left:
                raise
            log.exception("Stage %s failed; %d retries left", name, retries_left)
            time.sleep(retry_seconds)


def _aggregate_ticker_sentiment(store: Store) -> DataFrame:
    return (
        explode_cashtags(store.read_posts())
        .groupBy("ticker")
        .agg(count("*").alias("posts"), *title_label_counts("Positive", "Negative"))
    )


def build_ticker_report(
    store: Store, ticker_sentiment: DataFrame | None = None
) -> DataFrame:
    """Return the post and sentiment counts, profile kind, and latest indicators for each mentioned ticker.

    The counts are computed from the stored posts unless ``ticker_sentiment`` provides them.
    """
    ticker_sentiment = (
        _aggregate_ticker_sentiment(store)
        if ticker_sentiment is None
        else ticker_sentiment
    )
    latest_indicators = get_latest_rows(store.indicators.read()).selectExpr(
        "ticker",
        "series_rows AS indicator_rows",
        "date AS last_date",
        "close",
        "rsi",
        "macd_hist",
    )
    return (
        ticker_sentiment.join(
            resolve_symbol_kinds(store.profile_fields.read()).toDF("ticker", "kind"),
            "ticker",
            "left",
        )
        .join(latest_indicators, "ticker", "left")
        .fillna(0, ["indicator_rows"])
    )
