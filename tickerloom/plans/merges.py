"""Jobs that merge fetched posts and bars into their tables and report the merge action for each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.bars import BAR_VALUE_COLUMNS, current_bars
from tickerloom.operators.posts import get_latest_posts
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, PRICE_BARS


def run_posts_merge(spark: SparkSession, *, posts: str, store: str) -> DataFrame:
    """Merge a batch of polled posts into the ``fetched_posts`` table, and return row counts by merge action."""
    return (
        merge_fetched_posts(FORUM_POSTS.read(spark, posts), Store(spark, store))
        .groupBy("action")
        .count()
    )


def run_bars_merge(spark: SparkSession, *, bars: str, store: str) -> DataFrame:
    """Merge a batch of fetched bars into the ``bars`` table, and return row counts by merge action."""
    return (
        merge_bars(PRICE_BARS.read(spark, bars), Store(spark, store))
        .groupBy("action")
        .count()
    )


def merge_fetched_posts(fetched_posts: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch of posts and return the table with each post's ``action``: inserted, updated or kept."""
    return _merge(get_latest_posts(fetched_posts), store.fetched_posts, "'updated'")


def merge_bars(fetched_bars: DataFrame, store: Store) -> DataFrame:
    """Upsert a batch of bars and return the table with each bar's ``action``: inserted, restated, confirmed or kept."""
    unchanged_sql = " AND ".join(
        f"offered.{column} <=> held.{column}" for column in BAR_VALUE_COLUMNS
    )
    return _merge(
        current_bars(fetched_bars),
        store.bars,
        f"IF({unchanged_sql}, 'confirmed', 'restated')",
    )


def _merge(batch: DataFrame, table: KeyedTable, update_action_sql: str) -> DataFrame:
    """Upsert the batch, writing only its rows. The returned merge report is lazy, so its join runs only if read."""
    existing = table.read().selectExpr(*table.key, "struct(*) AS held")
    incoming = table.upsert(batch).selectExpr(*table.key, "struct(*) AS offered")
    action_sql = f"""CASE WHEN held IS NULL THEN 'inserted'
                      WHEN offered.fetched_at >= held.fetched_at THEN {update_action_sql} ELSE 'kept' END"""
    return (
        existing.join(incoming, list(table.key), "full")
        .selectExpr(
            f"{action_sql} AS action", "IF(action = 'kept', held, offered) AS winner"
        )
        .select("winner.*", "action")
    )
