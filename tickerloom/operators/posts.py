"""Transformations on raw forum posts, which have one row per post and fetch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, max_by, when

from tickerloom.functions.dates import TIME_FILTERS, within_time_filter
from tickerloom.operators.keyed import latest_per_key, top_n_per_key
from tickerloom.operators.sentiment import Scorer, score_texts
from tickerloom.operators.versions import VersionHistoryBuilder


def get_latest_posts(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each post."""
    return latest_per_key(fetches, ["id"], ["fetched_at"])


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by post id and fetch time."""
    return fetches.dropDuplicates(["id", "fetched_at"])


def polled_posts(
    fetches: DataFrame,
    forums: Sequence[str] | None = None,
    time_filter: str = "day",
    limit: int | None = None,
) -> DataFrame:
    """Return the posts that each poll emits: those created within ``time_filter`` before the poll.

    ``limit`` keeps only the highest-scoring posts per forum and poll.
    """
    if forums is not None:
        fetches = fetches.filter(col("forum").isin(list(forums)))
    is_recent = within_time_filter("created_utc", "fetched_at", time_filter)
    polled = deduplicate_fetches(
        fetches.filter("created_utc <= fetched_at").filter(is_recent)
    )
    if limit is None:
        return polled
    return top_n_per_key(
        polled, ["forum", "fetched_at"], [desc("score"), "id"], limit
    ).drop("rank")


def get_top_posts(
    fetches: DataFrame, time_filters: Sequence[str] = TIME_FILTERS, limit: int = 25
) -> DataFrame:
    """Return the highest-scoring posts per forum and time filter, relative to the newest post's creation time."""
    creation_times = fetches.groupBy("id").agg(
        max_by("created_utc", "fetched_at").alias("created")
    )
    reference_time = creation_times.select(F.max("created")).scalar()
    matching_filters = array(
        *(
            when(within_time_filter("created_utc", "now", name), name)
            for name in time_filters
        )
    )
    candidates = (
        get_latest_posts(fetches)
        .withColumn("now", reference_time)
        .withColumn("time_filter", explode(matching_filters))
    ).filter("time_filter IS NOT NULL")
    return top_n_per_key(
        candidates, ["time_filter", "forum"], [desc("score"), "id"], limit
    ).select("time_filter", "forum", "rank", "id", "score", "created_utc")


def score_post_sentiment(fetches: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each post's id with the sentiment label and score of its latest title and body."""
    text_cols = ("title", "selftext")
    return score_texts(
        get_latest_posts(fetches).select("id", *text_cols), scorer, *text_cols
    ).drop(*text_cols)


def build_edit_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's title, body and author."""
    builder = VersionHistoryBuilder(
        key=["id"],
        order=["fetched_at"],
        tracked=["title", "selftext", "author"],
        last=["score"],
    )
    return builder(fetches).withColumnsRenamed(
        {"observations": "fetches", "score": "last_score"}
    )
