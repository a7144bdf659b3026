"""Tests that jobs avoid redundant reads, parsing and shuffles. All inputs are synthetic."""

import os
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.building import (
    at,
    make_bar_row,
    make_post_row,
    make_dataframe,
    make_message_row,
    encode_post,
    collect_dicts,
    generate_weekdays,
    write_rows,
    write_tables,
)
from tickerloom.plans import profiles as profile_plans
from tickerloom.plans.daily import run_daily, build_ticker_report
from tickerloom.plans.dashboard import publish_dashboard, serve_page
from tickerloom.plans.posts import backfill_posts, run_posts_job, decode_and_deduplicate
from tickerloom.plans.produce import produce_posts
from tickerloom.plans.stocks import run_stocks_job
from tickerloom.sources import topic as topics
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.store import Store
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

REGISTRY = [
    {"subject": "post_log-value", "version": 1, "schema_id": 1, "schema_text": "{}"}
]
LISTING = [{"symbol": "QV"}, {"symbol": "ZZ"}]
EDGE_CASE_FETCHES = [
    make_post_row("a", title="QV ZZ"),
    make_post_row("a", title="QV ZZ"),
    make_post_row(None, selftext="QV"),
    make_post_row("blank"),
]


def _with_row_counter(df, accumulator):
    """Return the rows unchanged, incrementing the accumulator each time Spark evaluates one."""
    return df.filter(
        udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
    )


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a function that starts counting the rows Spark reads from a keyed table."""

    def install_counter(table_name):
        accumulator = spark.sparkContext.accumulator(0)
        original_read = KeyedTable.read

        def counting_read(table, **options):
            df = original_read(table, **options)
            return (
                _with_row_counter(df, accumulator) if table.name == table_name else df
            )

        monkeypatch.setattr(KeyedTable, "read", counting_read)
        return accumulator

    return install_counter


@pytest.fixture
def calls_of(monkeypatch):
    """Return a function that spies on a callable, recording the positional arguments of each call."""

    def install_spy(target, name):
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
        )
        return calls

    return install_spy


@pytest.fixture
def produce(cluster_like, tmp_path):
    """Return a function that adds a file of fetches, produces the new ones and returns the topic's offsets and post IDs."""
    registry_path = write_rows(SCHEMA_VERSIONS, REGISTRY, tmp_path / "registry")
    topic = FileTopic(cluster_like, str(tmp_path / "topic"))

    def write_and_produce(fetches, **options):
        posts_path = write_rows(FORUM_POSTS, fetches, tmp_path / "polled posts")
        produce_posts(
            cluster_like,
            posts=posts_path,
            registry=registry_path,
            topic=topic.location,
            **options
        )
        return sorted(
            (row.msg_offset, row.id) for row in topic.read_with_posts().collect()
        )

    return write_and_produce


def _lookup_locations(data_dir):
    return {
        "listing": LISTED_SYMBOLS.location(data_dir),
        "sentiment": SENTIMENT_WORDS.location(data_dir),
    }


def _populate_store(store, base_dir, **rows_by_table):
    """Load the rows into the store and return the locations needed to publish the dashboard."""
    spark = store.spark
    data_dir = write_tables(
        base_dir / "data", files=4, listed_symbols=LISTING, **rows_by_table
    )
    backfill_posts(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        store=store.location,
        **_lookup_locations(data_dir)
    )
    profiles_path = TICKER_PROFILES.location(data_dir)
    run_stocks_job(
        spark,
        bars=PRICE_BARS.location(data_dir),
        profiles=profiles_path,
        store=store.location,
    )
    return {
        "store": store.location,
        "labels": FACT_LABELS.location(data_dir),
        "output": str(base_dir / "views"),
    }


def _format_plan(df):
    """Format the physical plan with one line per node, excluding nodes that populate a cache."""

    def walk(node):
        yield re.sub(r"#\d+L?", "", node.simpleString(25))
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return "\n".join(
        walk(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    )


def _shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _format_plan(df))


def test_producer_does_not_reread_processed_files(produce, store, tmp_path):
    assert produce([], store=store.location) == []
    assert produce(EDGE_CASE_FETCHES, store=store.location) == [
        (0, "None"),
        (1, "a"),
        (2, "blank"),
    ]
    # Corrupt each file but preserve its size and mtime, so only reading it would reveal the change.
    for file in (tmp_path / "polled posts").iterdir():
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert produce([make_post_row("b")], store=store.location)[3:] == [(3, "b")]


def test_deduplicates_against_topic_only_when_timestamps_overlap(
    produce, calls_of, store
):
    prefix_sum_calls = calls_of(topics, "with_sums_before")
    later = "2024-03-01 13:00"
    for fetches in (
        [make_post_row("a")],
        [make_post_row("b", later)],
        [make_post_row("b", later), make_post_row("c", later)],
    ):
        messages = produce(fetches, store=store.location)
    assert messages == [(0, "a"), (1, "b"), (2, "c")]
    assert ["LeftAnti" in _format_plan(df) for df, *_ in prefix_sum_calls] == [
        False,
        False,
        True,
    ]


def test_daily_run_reads_stored_posts_once(spark, store, tmp_path, count_reads):
    data_dir = write_tables(
        tmp_path,
        forum_posts=EDGE_CASE_FETCHES,
        listed_symbols=LISTING,
        schema_versions=REGISTRY,
    )
    post_reads = count_reads("posts")

    def run():
        locations = {
            "data_dir": data_dir,
            "topic": str(tmp_path / "topic"),
            "store": store.location,
        }
        return sorted(run_daily(spark, **locations, run_id="day", retries=0).collect())

    report = run()
    assert [(row.ticker, row.posts) for row in report] == [("QV", 2), ("ZZ", 1)]
    assert post_reads.value == 3
    assert run() == report == sorted(build_ticker_report(store).collect())


def test_joins_payloads_to_offsets_without_extra_shuffle(produce, calls_of):
    add_segment_calls = calls_of(FileTopic, "_add_segment")
    assert produce([make_post_row("b"), make_post_row("a"), make_post_row("b")]) == [
        (0, "a"),
        (1, "b"),
    ]
    ((_, segment_df),) = add_segment_calls
    # One shuffle deduplicates the fetches; the other repartitions their offsets for the join.
    assert [key for key in _shuffle_keys(segment_df) if key.startswith("id")] == [
        "id, fetched_at",
        "id, msg_time",
    ]


def test_fetch_with_null_id_is_produced_once(produce):
    assert (
        produce(EDGE_CASE_FETCHES)
        == produce(EDGE_CASE_FETCHES)
        == [(0, "None"), (1, "a"), (2, "blank")]
    )


def test_deduplicated_posts_are_tagged_without_extra_shuffle(
    cluster_like, odd_dir, store, monkeypatch
):
    shuffle_keys_by_table = {}
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, batch):
        shuffle_keys_by_table[table.name] = _shuffle_keys(batch)
        return original_upsert(table, batch)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    run_posts_job(
        cluster_like,
        topic=POST_LOG.location(odd_dir),
        store=store.location,
        **_lookup_locations(odd_dir)
    )
    assert shuffle_keys_by_table["posts"] == ["ticker"]


def test_invalid_message_dedup_keys_do_not_collide_with_each_other_or_post_ids(spark):
    timestamp = "1970-01-01"
    lookalike_id = "{0, 1, 0}"
    # The malformed messages are synthetic.
    invalid_rows = [
        make_message_row(0, 1, timestamp, None),
        make_message_row(1, 0, timestamp, b"x"),
        make_message_row(None, 1, timestamp, encode_post(id="")),
    ]
    invalid_rows += [
        make_message_row(1, None, timestamp, None),
        make_message_row(0, 9, timestamp, encode_post(id="a") + b"x"),
    ]
    valid_rows = [
        make_message_row(0, offset, timestamp, encode_post(id=post_id))
        for offset, post_id in enumerate(["a", "a", lookalike_id], 2)
    ]
    deduplicated_df = decode_and_deduplicate(
        make_dataframe(spark, POST_LOG, 2 * (invalid_rows + valid_rows))
    )
    rejected_rows = collect_dicts(
        deduplicated_df.filter("rejected IS NOT NULL")
        .select("rejected.*")
        .drop("reason")
    )
    assert len(rejected_rows) == len(invalid_rows) and all(
        row in rejected_rows for row in invalid_rows
    )
    posts_df = deduplicated_df.filter("rejected IS NULL").select(
        "id", "_position.msg_offset"
    )
    assert dict(posts_df.collect()) == {"a": 3, lookalike_id: 4}


def test_publishing_reads_posts_and_indicators_once(
    cluster_like, store, tmp_path, count_reads
):
    days = generate_weekdays(date(2024, 1, 1), 40)
    bars = [
        make_bar_row("QV", day, None if day == days[5] else 5.0)
        for day in reversed(days)
    ]
    locations = _populate_store(
        store,
        tmp_path,
        forum_posts=EDGE_CASE_FETCHES,
        price_bars=2 * bars + [make_bar_row(None, days[0], 1.0)],
    )
    post_reads = count_reads("posts")
    indicator_reads = count_reads("indicators")
    index_df = publish_dashboard(cluster_like, **locations).select(
        "ticker", "position", "posts", "chart_rows"
    )
    assert sorted(index_df.collect()) == [("QV", 1, 2, 40), ("ZZ", 2, 1, 0)]
    assert (post_reads.value, indicator_reads.value) == (3, 40)
    dates_per_file = [
        pq.read_table(file)["date"].to_pylist()
        for file in (tmp_path / "views/charts").rglob("*.parquet")
    ]
    assert list(filter(None, dates_per_file)) == [days]


def test_store_without_mentions_has_empty_pages(spark, store, tmp_path):
    locations = _populate_store(store, tmp_path, forum_posts=[make_post_row("blank")])
    assert publish_dashboard(spark, **locations).isEmpty()
    assert serve_page(spark, output=locations["output"], ticker="QV").isEmpty()


def test_cards_for_skewed_ticker_are_split_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    fetches = [make_post_row(str(n), title="QV") for n in range(2000)]
    locations = _populate_store(
        Store(session, str(tmp_path / "store")), tmp_path, forum_posts=fetches
    )
    publish_dashboard(session, **locations)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "views/cards").rglob("*.parquet")
    ]
    assert sum(row_counts) == 2000 and max(row_counts) < 700


def test_profiles_are_parsed_once_before_concurrent_actions(spark, store, monkeypatch):
    parse_counter = spark.sparkContext.accumulator(0)
    counts_at_start = []
    route_profiles = profile_plans.route_profiles
    run_together = profile_plans.run_together

    def spy_run_together(*actions):
        counts_at_start.append(parse_counter.value)
        return run_together(*actions)

    monkeypatch.setattr(
        profile_plans,
        "route_profiles",
        lambda responses_df: _with_row_counter(
            route_profiles(responses_df), parse_counter
        ),
    )
    monkeypatch.setattr(profile_plans, "run_together", spy_run_together)
    # The truncated response is synthetic.
    responses = [
        ("QV", '{"quoteType": "ETF"}'),
        (None, '{"quoteType": "EQUITY"}'),
        ("QV", None),
        ("ZZ", "{"),
        ("", ""),
    ]
    rows = [
        {
            "fetch_id": fetch_id,
            "symbol": symbol,
            "fetched_at": at("2024-01-01"),
            "info": info,
        }
        for fetch_id, (symbol, info) in enumerate(responses)
    ]
    profile_plans.merge_profiles(
        make_dataframe(spark, TICKER_PROFILES, 2 * rows), store
    )
    assert counts_at_start[0] == parse_counter.value == len(rows)
    assert {
        (row.symbol, row.text_value) for row in store.profile_fields.read().collect()
    } == {("QV", "ETF"), (None, "EQUITY")}
    rejected_rows = sorted(
        store.rejected_profiles.read().select("fetch_id", "reason").collect()
    )
    assert rejected_rows == [(2, "no_answer"), (3, "malformed"), (4, "malformed")]
