"""Tests for batch job reruns, failure recovery and side outputs, using synthetic data and simulated failures."""

import json
from datetime import date

import pytest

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
from tests.comparing import assert_same_rows, run_sql
from tickerloom.functions import frames
from tickerloom.plans import daily, produce
from tickerloom.plans.dashboard import VIEW_KEYS, look_up, publish_dashboard, serve_page
from tickerloom.plans.export import export_table
from tickerloom.plans.incremental import run_posts_increment
from tickerloom.plans.listing import load_listing, refresh_listing
from tickerloom.plans.merges import merge_bars
from tickerloom.plans.posts import backfill_posts, quarantine_messages, run_posts_job
from tickerloom.plans.prices import check_bars, run_statistics_job
from tickerloom.plans.profiles import split_profiles
from tickerloom.plans.stocks import run_stocks_job
from tickerloom.queries import jobs_sql
from tickerloom.sources import topic as topics
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.tables import (
    FACT_LABELS,
    FORUM_POSTS,
    LISTED_SYMBOLS,
    POST_LOG,
    PRICE_BARS,
    SENTIMENT_WORDS,
)
from tickerloom.sources.topic import FileTopic, open_topic


def _lookup_locations(data_dir):
    return {
        "listing": LISTED_SYMBOLS.location(data_dir),
        "sentiment": SENTIMENT_WORDS.location(data_dir),
    }


def test_posts_job_retains_stored_posts_and_ignores_stale_messages(
    spark, odd_dir, store, tmp_path
):
    malformed = make_message_row(1, 0, "2024-01-01", b"broken")
    first_batch = [
        make_message_row(0, 0, "2024-01-02", encode_post(id="a", title="QV good")),
        make_message_row(0, 1, "2024-01-02", encode_post(id="b")),
    ]
    second_batch = [
        make_message_row(0, 2, "2024-01-01", encode_post(id="a", title="stale"))
    ]
    for name, messages in {"first": first_batch, "second": second_batch}.items():
        topic = write_rows(POST_LOG, [*messages, malformed], tmp_path / name)
        posts_df = run_posts_job(
            spark, topic=topic, store=store.location, **_lookup_locations(odd_dir)
        )
    assert sorted((row.id, row.title, row.cashtags) for row in posts_df.collect()) == [
        ("a", "QV good", ["QV"]),
        ("b", "None", []),
    ]
    assert collect_dicts(store.rejected_messages.read()) == [
        malformed | {"reason": "bad_magic"}
    ]

    export_table(
        spark,
        store=store.location,
        table="posts",
        connector="orc",
        options=[f"path={tmp_path}/export"],
    )
    assert spark.read.orc(f"{tmp_path}/export").filter(
        "id = 'a'"
    ).first().title_sentiment == ["100.0", "Positive"]


def test_failure_before_offset_commit_causes_no_data_loss_or_duplicates(
    spark, odd_dir, store, monkeypatch
):
    def run(**options):
        topic = POST_LOG.location(odd_dir)
        return run_posts_increment(
            spark,
            topic=topic,
            store=store.location,
            **_lookup_locations(odd_dir),
            **options,
        )

    def fail_on_offset_commit(table, batch, upsert=KeyedTable.upsert):
        if table.name == "consumer_runs":
            raise OSError("made-up failure")
        return upsert(table, batch)

    for until in (at("2024-07-01"), at("2025-01-01"), None):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(KeyedTable, "upsert", fail_on_offset_commit)
            run(until=until)
        resumed_df = run(until=until).drop("next_offsets", "posts_commit")
    assert_same_rows(
        resumed_df.toArrow(), run_sql(jobs_sql.POSTS_INCREMENTAL_JOB, odd_dir)
    )
    reports = resumed_df.collect()
    assert (
        sum(report.messages for report in reports)
        == POST_LOG.load(spark, odd_dir).count()
    )
    assert (
        sum(report.rejected for report in reports)
        == store.rejected_messages.read().count()
    )
    assert_same_rows(store.read_posts().toArrow(), run_sql(jobs_sql.POSTS_JOB, odd_dir))


def test_daily_run_resumes_from_failed_stage_after_exhausting_retries(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    topic.restore(POST_LOG.load(spark, odd_dir))
    calls = []

    def patch_stage(name, failures):
        stage = getattr(daily, name)

        def run_flaky_stage(*args, **kwargs):
            calls.append(name)
            stage(*args, **kwargs)
            if calls.count(name) <= failures:
                raise OSError("made-up failure")

        monkeypatch.setattr(daily, name, run_flaky_stage)

    def run():
        locations = {
            "data_dir": odd_dir,
            "topic": topic.location,
            "store": store.location,
        }
        return daily.run_daily(
            spark, **locations, run_id="day", retries=1, retry_seconds=0
        )

    patch_stage("produce_posts", failures=1)
    patch_stage("run_posts_job", failures=2)
    patch_stage("run_stocks_job", failures=0)
    with pytest.raises(OSError):
        run()
    assert calls == ["produce_posts"] * 2 + ["run_posts_job"] * 2
    report_df = run()
    assert calls[4:] == ["run_posts_job", "run_stocks_job"]
    assert_same_rows(report_df.toArrow(), run_sql(jobs_sql.DAILY_RUN_JOB, odd_dir))
    sent_df = topic.read_with_posts().filter("id IS NOT NULL")
    assert sent_df.count() == sent_df.select("id", "msg_time").distinct().count()


def test_incremental_daily_run_reads_only_new_input(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        listed_symbols=[{"symbol": "QV"}],
        schema_versions=[
            {
                "subject": "post_log-value",
                "version": 1,
                "schema_id": 1,
                "schema_text": "{}",
            }
        ],
    )
    ids_per_run = []
    polled_posts = produce.polled_posts

    def record_input_ids(fetches_df, *args):
        ids_per_run.append([row.id for row in fetches_df.collect()])
        return polled_posts(fetches_df, *args)

    monkeypatch.setattr(produce, "polled_posts", record_input_ids)
    # The second file contains late-arriving data.
    for day in ("2024-03-02", "2024-03-01"):
        write_tables(
            tmp_path / "data", forum_posts=[make_post_row(day, day, day, title="QV")]
        )
        locations = {
            "data_dir": data_dir,
            "topic": str(tmp_path / "topic"),
            "store": store.location,
        }
        report_df = daily.run_daily(spark, **locations, incremental=True, retries=0)
    assert ids_per_run == [["2024-03-02"], ["2024-03-01"]]
    assert [(row.ticker, row.posts) for row in report_df.collect()] == [("QV", 2)]
    assert [run.messages for run in store.consumer_runs.read().collect()] == [1, 1]


def test_dashboard_views_support_lookup_and_are_overwritten_on_republish(
    spark, store, tmp_path, capsys
):
    days = generate_weekdays(date(2024, 1, 1), 40)
    data_dir = write_tables(
        tmp_path / "data",
        listed_symbols=[{"symbol": "QV"}, {"symbol": "ZZ"}],
        price_bars=[make_bar_row("QV", day, 5.0) for day in reversed(days)],
        ticker_profiles=[
            {
                "fetch_id": 1,
                "symbol": "QV",
                "fetched_at": at("2024-01-01"),
                "info": '{"quoteType": "ETF"}',
            }
        ],
        fact_labels=[
            {"kind": "etf", "ordinal": 1, "field": "totalAssets", "label": "Assets"}
        ],
    )
    output = str(tmp_path / "views")

    def publish(post):
        posts_path = write_rows(FORUM_POSTS, [post], tmp_path / "posts")
        backfill_posts(
            spark, posts=posts_path, store=store.location, **_lookup_locations(data_dir)
        )
        profiles_path = f"{data_dir}/ticker_profiles.parquet"
        run_stocks_job(
            spark,
            bars=PRICE_BARS.location(data_dir),
            profiles=profiles_path,
            store=store.location,
        )
        labels_path = FACT_LABELS.location(data_dir)
        hidden_dates = ["01-01", "2024-01-02", "2023-01-03"]
        publish_dashboard(
            spark,
            store=store.location,
            labels=labels_path,
            output=output,
            hidden_dates=hidden_dates,
        )
        return {
            view: look_up(spark, output=output, view=view, ticker="QV").collect()
            for view in VIEW_KEYS
        }

    rows_by_view = publish(make_post_row("a", title="QV ZZ"))
    assert [row.date for row in rows_by_view.pop("charts")] == days[2:]
    assert all(len(rows) == 1 for rows in rows_by_view.values())
    page_df = serve_page(spark, output=output, ticker="QV")
    assert dict(page_df.groupBy("section").count().collect()) == {
        "summary": 1,
        "fact": 1,
        "post": 1,
        "chart": 38,
    }
    page_df.explain("formatted")
    assert capsys.readouterr().out.count("EqualTo(ticker,QV)") == 4
    assert not any(publish(make_post_row("a", "2024-03-02", title="only ZZ")).values())


def test_merge_bars_ignores_stale_batch(spark, store):
    day = date(2024, 1, 1)
    merge_bars(
        make_dataframe(spark, PRICE_BARS, [make_bar_row("QV", day, 2.0, "2024-02-01")]),
        store,
    )
    merged_df = merge_bars(
        make_dataframe(spark, PRICE_BARS, [make_bar_row("QV", day, 1.0, "2024-01-01")]),
        store,
    )
    assert [(row.close, row.action) for row in merged_df.collect()] == [(2.0, "kept")]
    assert merged_df.drop("action").collect() == store.bars.read().collect()


def test_statistics_job_overwrites_output_in_sorted_order(spark, store, tmp_path):
    for tickers in (["OLD"], ["B", "A"]):
        rows = [
            make_bar_row(ticker, date(2024, month, 1), 1.0)
            for ticker in tickers
            for month in (2, 1)
        ]
        run_statistics_job(
            spark,
            bars=write_rows(PRICE_BARS, rows, tmp_path / tickers[0]),
            output=store.location,
        )
    monthly_df = (
        store.table("monthly_extremes", ["ticker"])
        .read()
        .selectExpr("input_file_name()", "ticker", "period_no")
    )
    assert [
        row[1:] for row in sorted(monthly_df.collect(), key=lambda row: row[0])
    ] == [("A", 1), ("A", 2), ("B", 1), ("B", 2)]


def test_invalid_bars_are_written_to_side_table(spark, store, tmp_path):
    day = date(2024, 1, 1)
    rows = [
        make_bar_row("FINE", day, 5.0),
        make_bar_row("GAP", day, None),
        make_bar_row("UPSIDE", day, 5.0, high=1.0),
        make_bar_row("ZERO", day, 1.0),
    ]
    check_bars(
        spark,
        bars=write_rows(PRICE_BARS, rows, tmp_path / "bars"),
        output=store.location,
    )
    invalid_df = (
        store.table("faulty_bars", ["ticker"])
        .read()
        .select("ticker", "incomplete", "nonpositive", "inconsistent")
    )
    assert {row[0]: row[1:] for row in invalid_df.collect()} == {
        "GAP": (1, 0, 0),
        "UPSIDE": (0, 0, 1),
        "ZERO": (0, 1, 0),
    }


def test_load_listing_preserves_na_symbol_and_rejects_blank_symbols(
    spark, store, tmp_path
):
    lines = [
        "symbol,name,exchange,assetType,ipoDate,delistingDate,status",
        'NA,"Nano ""A"", Inc",XX,Stock,2020-01-02,null,Active',
        ",Nameless,XX,ETF,2020-01-02,null,Active",
    ]
    (tmp_path / "listing.csv").write_bytes("\r\n".join(lines).encode())
    symbols_df = load_listing(
        spark, csv=str(tmp_path / "listing.csv"), store=store.location
    )
    assert [tuple(row) for row in symbols_df.collect()] == [
        ("NA", 1, 'Nano "A", Inc', False, True, date(2020, 1, 2), None)
    ]
    assert [
        row.name for row in store.table("rejected_listings", ["name"]).read().collect()
    ] == ["Nameless"]


def test_failed_or_repeated_listing_refresh_leaves_posts_unchanged(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    def write_listing(*symbols):
        (path := tmp_path / f"{symbols[0]}.csv").write_text(
            "\n".join(["symbol", *symbols])
        )
        return {"csv": str(path), "store": store.location}

    def fail_upsert(table, batch):
        raise OSError("made-up failure")

    topic = write_rows(
        POST_LOG,
        [make_message_row(0, 0, "2024-01-01", encode_post(id="a", title="OLD NA QV"))],
        tmp_path / "log",
    )
    load_listing(spark, **write_listing("OLD", "QV"))
    (post,) = collect_dicts(
        run_posts_job(
            spark,
            topic=topic,
            sentiment=_lookup_locations(odd_dir)["sentiment"],
            store=store.location,
        )
    )
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(KeyedTable, "upsert", fail_upsert)
        refresh_listing(spark, **write_listing("NA", "QV"))
    assert collect_dicts(store.read_posts()) == [post]
    assert tuple(refresh_listing(spark, **write_listing("NA", "QV")).first()) == (
        "a",
        ["NA", "QV"],
        ["NA"],
        ["OLD"],
    )
    assert tuple(refresh_listing(spark, **write_listing("NA", "QV")).first()) == (
        "a",
        ["NA", "QV"],
        [],
        [],
    )
    assert collect_dicts(store.read_posts()) == [post | {"cashtags": ["NA", "QV"]}]


def test_posts_job_decodes_each_message_once(spark, odd_dir, store, monkeypatch):
    decode_count = spark.sparkContext.accumulator(0)
    string_spans = frames._string_spans
    monkeypatch.setattr(
        frames,
        "_string_spans",
        lambda values, n: decode_count.add(len(values)) or string_spans(values, n),
    )
    run_posts_job(
        spark,
        topic=POST_LOG.location(odd_dir),
        store=store.location,
        **_lookup_locations(odd_dir),
    )
    assert decode_count.value == POST_LOG.load(spark, odd_dir).count()


def test_offset_assignment_excludes_payload_columns(
    spark, odd_dir, tmp_path, monkeypatch
):
    input_columns = []
    with_sums_before = topics.with_sums_before

    def record_input_columns(df, *args, **kwargs):
        input_columns.append(df.columns)
        return with_sums_before(df, *args, **kwargs)

    monkeypatch.setattr(topics, "with_sums_before", record_input_columns)
    registry = f"{odd_dir}/schema_versions.parquet"
    produce.produce_posts(
        spark,
        posts=FORUM_POSTS.location(odd_dir),
        registry=registry,
        topic=str(tmp_path / "log"),
    )
    assert input_columns == [["id", "msg_time", "msg_partition"]]


def test_kafka_read_starts_from_saved_offsets(spark):
    topic = open_topic(spark, "kafka://broker.invalid:9092/posts")
    assert topic.read_options({})["startingOffsets"] == "earliest"
    starting_offsets = json.loads(
        topic.read_options({1: 70, 6: 2**40})["startingOffsets"]
    )
    assert starting_offsets == {
        "posts": {"0": -2, "1": 70, "2": -2, "3": -2, "4": -2, "6": 2**40}
    }


def test_quarantine_messages_is_idempotent(spark, store, tmp_path):
    tombstone = make_message_row(0, 1, "2024-01-01", None)
    topic = write_rows(
        POST_LOG,
        [make_message_row(0, 0, "2024-01-01", encode_post(id="a")), tombstone],
        tmp_path / "log",
    )
    for _ in range(2):
        quarantined_df = quarantine_messages(spark, topic=topic, store=store.location)
        assert collect_dicts(quarantined_df) == [tombstone | {"reason": "tombstone"}]


def test_split_profiles_writes_stock_etf_and_rejected_tables(spark, store, tmp_path):
    responses = {
        "stock": '{"quoteType": "EQUITY"}',
        "etf": '{"quoteType": "ETF"}',
        "rejected": "{",
    }
    request = {"symbol": "QV", "fetched_at": at("2024-01-01")}
    rows = [
        request | {"fetch_id": fetch_id, "info": info}
        for fetch_id, info in enumerate(responses.values())
    ]
    data_dir = write_tables(tmp_path / "data", ticker_profiles=rows * 2)
    split_profiles(
        spark, profiles=f"{data_dir}/ticker_profiles.parquet", output=store.location
    )
    for route, info in responses.items():
        assert [
            row.info
            for row in store.table(f"{route}_records", ["fetch_id"]).read().collect()
        ] == [info]
