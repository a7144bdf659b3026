"""Tests for late data, restarts and batch replay in the streaming jobs. All inputs and failures are synthetic."""

import math
from datetime import date
from itertools import count, islice, product

import pytest

from tests.building import at, make_post_row, collect_dicts, write_rows, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tickerloom.operators.sentiment import MAX_INLINE_WORDS
from tickerloom.queries import streams_sql
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LISTED_SYMBOLS,
    POST_LOG,
    PRICE_BARS,
    SENTIMENT_WORDS,
    TICKER_PROFILES,
)
from tickerloom.streaming import mentions, posts

INPUTS = {
    "topic": POST_LOG,
    "posts": FORUM_POSTS,
    "bars": PRICE_BARS,
    "profiles": TICKER_PROFILES,
    "listing": LISTED_SYMBOLS,
    "sentiment": SENTIMENT_WORDS,
}


def _run_stream_to_completion(job, store, **locations):
    query = job(
        store.spark,
        **locations,
        store=store.location,
        checkpoint=f"{store.location}-checkpoint",
        batch_size=1,
    )
    query.awaitTermination()
    return [progress.batchId for progress in query.recentProgress]


def test_late_post_merges_two_bursts(store, tmp_path):
    def ingest_posts(*times):
        rows = [
            make_post_row(time, created=f"2024-03-01 {time}", author="ann")
            for time in times
        ]
        _run_stream_to_completion(
            posts.stream_bursts,
            store,
            posts=write_rows(FORUM_POSTS, rows, tmp_path / "feed"),
        )
        bursts = collect_dicts(posts.read_bursts(store).orderBy("first_post"))
        return [
            f"{burst['first_post']:%H:%M}-{burst['last_post']:%H:%M} x{burst['posts']}"
            for burst in bursts
        ]

    assert ingest_posts("08:00", "08:10", "09:10", "09:15", "09:45:01") == [
        "08:00-08:10 x2",
        "09:10-09:15 x2",
    ]
    assert ingest_posts("08:40", "08:00", "07:59") == ["07:59-09:15 x6"]


def test_late_fetches_are_written_to_side_table_once(store, tmp_path):
    rows = [
        make_post_row("on time", "2024-03-02 09:00"),
        make_post_row("late", "2024-03-02 09:00:01"),
    ]
    write_rows(FORUM_POSTS, rows, tmp_path / "feed")
    _run_stream_to_completion(
        posts.stream_first_states,
        store,
        posts=write_rows(FORUM_POSTS, rows, tmp_path / "feed"),
    )
    assert [row.id for row in posts.first_states(store).read().collect()] == ["on time"]
    assert [
        row["fetched_at"] for row in collect_dicts(posts.late_fetches(store).read())
    ] == [at("2024-03-02 09:00:01")]


def test_stream_with_trigger_interval_picks_up_new_files(spark, store, tmp_path):
    source_path = write_rows(FORUM_POSTS, [make_post_row("a")], tmp_path / "feed")
    locations = {
        "posts": source_path,
        "store": store.location,
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    query = posts.stream_first_states(spark, **locations, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        spark.read.parquet(source_path).replace("a", "b").write.mode("append").parquet(
            source_path
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(row.id for row in posts.first_states(store).read().collect()) == [
        "a",
        "b",
    ]


def test_sentiment_stream_handles_word_list_above_inline_limit(store, tmp_path):
    tables = generate_edge_case_tables()
    letter_sequences = islice(product("qxzjv", repeat=7), MAX_INLINE_WORDS + 1)
    tables["sentiment_words"] += [
        {"word": "".join(letters), "polarity": 1} for letters in letter_sequences
    ]
    data_dir = write_tables(tmp_path / "data", files=2, **tables)
    locations = {
        name: INPUTS[name].location(data_dir)
        for name in ("posts", "listing", "sentiment")
    }
    _run_stream_to_completion(mentions.stream_mood, store, **locations)
    assert_same_rows(
        mentions.read_sentiment_windows(store).toArrow(),
        run_sql(streams_sql.STREAM_SLIDING_SENTIMENT, data_dir),
    )
