"""Incremental posts job that processes only unread messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tickerloom.operators.sentiment import Scorer
from tickerloom.plans.posts import (
    PostEnricher,
    decode_and_deduplicate,
    upsert_and_quarantine,
)
from tickerloom.runtime import cached
from tickerloom.sources import files
from tickerloom.sources.store import POSITION, Store
from tickerloom.sources.topic import (
    FileTopic,
    KafkaTopic,
    Offsets,
    build_offset_filter,
    open_topic,
)

OUTCOMES = ("rejected", "inserted", "updated", "stale")


def run_posts_increment(
    spark: SparkSession,
    *,
    topic: str,
    sentiment: str | Scorer,
    store: str,
    listing: str | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Ingest messages from the saved offsets onward, and return the reports of all runs so far.

    With ``until``, each partition stops before its first message at or after that time. Without a ``listing``,
    symbols are read from the store.
    """
    tables = Store(spark, store)
    consume(
        open_topic(spark, topic),
        tables,
        PostEnricher.load(spark, listing or tables, sentiment),
        until,
    )
    return tables.consumer_runs.read()


def consume(
    topic: FileTopic | KafkaTopic,
    store: Store,
    enricher: PostEnricher,
    until: datetime | None = None,
) -> None:
    """Process one batch. Offsets are committed last, with the run report, so an interrupted run is reprocessed."""
    last_run = store.consumer_runs.read().orderBy(desc("run_no")).first()
    run_no, start_offsets = (
        (last_run.run_no + 1, last_run.next_offsets) if last_run else (1, {})
    )
    unread = topic.read(start_offsets)
    end_offsets = {**start_offsets, **_resolve_end_offsets(unread, until)}
    messages = unread.filter(~build_offset_filter(end_offsets))

    baseline_commit = _get_baseline_commit(store, run_no)
    # Reuse the last run's post count unless another job has written to the table since.
    can_reuse_count = last_run and last_run.posts_commit == baseline_commit
    baseline_count = (
        last_run.stored_posts
        if can_reuse_count
        else store.posts.read(as_of=baseline_commit).count()
    )
    with cached(decode_and_deduplicate(messages)) as decoded:
        upsert_and_quarantine(decoded, store, enricher)
        existing_posts = store.posts.read(
            only=decoded.filter("rejected IS NULL").select("id"), as_of=baseline_commit
        )
        offsets_sql = ", ".join(
            f"{partition}, {offset}L" for partition, offset in end_offsets.items()
        )
        store.consumer_runs.upsert(
            _compute_outcomes(decoded, existing_posts).selectExpr(
                "*",
                f"{run_no} AS run_no",
                f"{messages.count()}L AS messages",
                f"{baseline_count}L + inserted AS stored_posts",
                f"cast(map({offsets_sql}) AS map<int, bigint>) AS next_offsets",
                f"{store.posts.last_commit()} AS posts_commit",
            )
        )


def _resolve_end_offsets(unread: DataFrame, until: datetime | None) -> Offsets:
    """Return each partition's exclusive end offset. Pinning these up front defers new arrivals to the next run."""
    past_cutoff = when(col("msg_time") >= lit(until), col("msg_offset"))
    return dict(
        unread.groupBy("msg_partition")
        .agg(coalesce(F.min(past_cutoff), F.max("msg_offset") + 1))
        .collect()
    )


def _get_baseline_commit(store: Store, run_no: int) -> int:
    """Record the current posts commit and return the run's earliest, so the baseline excludes its failed attempts."""
    marker_dir = f"{store.location}/consumer_starts/{run_no}"
    files.touch(store.spark, f"{marker_dir}/{store.posts.last_commit()}")
    return min(map(int, files.list_folder(store.spark, marker_dir)))


def _compute_outcomes(decoded: DataFrame, existing_posts: DataFrame) -> DataFrame:
    outcome_sql = "CASE WHEN held IS NULL THEN 'inserted' WHEN offered >= held THEN 'updated' ELSE 'stale' END"
    return (
        decoded.filter("rejected IS NULL")
        .selectExpr("id", f"{POSITION} AS offered")
        .join(existing_posts.selectExpr("id", f"{POSITION} AS held"), "id", "left")
        .selectExpr(f"{outcome_sql} AS outcome")
        .union(decoded.filter("rejected IS NOT NULL").selectExpr("'rejected'"))
        .selectExpr(*(f"count_if(outcome = '{name}') AS {name}" for name in OUTCOMES))
    )
