"""Tests that check reports against hand-computed values on both sides of each boundary. All rows are synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, lower

from tests.building import (
    at,
    make_bar_row,
    make_post_row,
    make_dataframe,
    make_message_row,
    encode_post,
    collect_dicts,
    generate_weekdays,
)
from tickerloom.operators import attention, profile_reports, returns, topic_audit
from tickerloom.operators.dashboard import cards, ticker_list
from tickerloom.operators.indicators import atr, compute_eligibility, with_indicators
from tickerloom.operators.mentions import get_top_posts_per_ticker, audit_dictionary
from tickerloom.operators.messages import decode_messages
from tickerloom.operators.posts import get_top_posts
from tickerloom.operators.price_statistics import compute_preset_ranges
from tickerloom.operators.profiles import (
    get_current_fields,
    profile_fields,
    route_profiles,
)
from tickerloom.operators.sentiment import WordListScorer, evaluate_scorer
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.sources import tables

MONDAY = date(2024, 3, 4)
SCORES = "title_label string, title_score double, selftext_label string, selftext_score double"
MENTIONS = tables.InputTable(
    "mentions", f"ticker string, {tables.FORUM_POSTS.schema}, {SCORES}"
)


def values(df, *columns):
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]


def mentions(spark, *rows):
    """Build a DataFrame of QV mentions from (creation time, column overrides) pairs."""
    posts = [
        {"ticker": "QV", **make_post_row(f"p{n:02d}", created=time), **overrides}
        for n, (time, overrides) in enumerate(rows)
    ]
    return make_dataframe(spark, MENTIONS, posts)


def make_bars_from_closes(spark, closes_by_offset):
    """Build QV price bars from closes keyed by day offset from ``MONDAY``."""
    return make_dataframe(
        spark,
        tables.PRICE_BARS,
        [
            make_bar_row("QV", MONDAY + timedelta(n), close)
            for n, close in closes_by_offset.items()
        ],
    )


def stock_fields(spark, *rows):
    responses = [
        {
            "fetch_id": n,
            "symbol": symbol,
            "fetched_at": at(time),
            "info": json.dumps({"quoteType": "EQUITY", **fields}),
        }
        for n, (symbol, time, fields) in enumerate(rows)
    ]
    return profile_fields(
        route_profiles(make_dataframe(spark, tables.TICKER_PROFILES, responses))
    )


@pytest.fixture
def log(spark):
    rows = [
        make_message_row(0, 3, "2024-01-01", encode_post(1, id="a")),
        make_message_row(0, 4, "2024-01-03", encode_post(2, id="a")),
        make_message_row(0, 7, "2024-01-02", encode_post(2, id="b"))
        | {"msg_key": None},
        make_message_row(0, 8, "2024-01-03", encode_post(5, id="b", title="edited"))
        | {"msg_key": b"other"},
        make_message_row(1, 0, "2024-01-03", encode_post(2, id="a", title="edited")),
        make_message_row(2, 0, "2024-01-02 23:59:59", None),
    ]
    return make_dataframe(spark, tables.POST_LOG, rows)


def test_replay_starts_at_first_offset_for_timestamp_and_keeps_out_of_order_messages(
    log,
):
    replayed_df = topic_audit.replay_from(log, at("2024-01-03"))
    assert values(replayed_df, "msg_partition", "msg_offset") == [
        (0, 4),
        (0, 7),
        (0, 8),
        (1, 0),
    ]


def test_delivery_summary_counts_gaps_and_keys_and_treats_timestamp_ties_as_in_order(
    log,
):
    summary_df = topic_audit.summarize_delivery(log).filter("msg_partition = 0")
    columns = (
        "messages",
        "missing_offsets",
        "null_keys",
        "distinct_keys",
        "top_key_messages",
        "out_of_order",
    )
    assert values(summary_df, *columns) == [(4, 2, 1, 2, 2, 1)]


def test_post_is_ambiguous_only_when_latest_versions_share_timestamp(log):
    redeliveries_df = topic_audit.find_redeliveries(decode_messages(log))
    expected = [("a", 3, 2, 2, True), ("b", 2, 2, 1, False)]
    assert (
        values(redeliveries_df, "id", "messages", "versions", "partitions", "ambiguous")
        == expected
    )


def test_schema_ids_are_current_outdated_or_unknown(spark, log):
    versions = [("post_log-value", 9, 2), ("post_log-value", 10, 1), ("other", 11, 5)]
    rows = [
        dict(zip(("subject", "version", "schema_id"), version)) for version in versions
    ]
    registry_df = make_dataframe(spark, tables.SCHEMA_VERSIONS, rows)
    usage_df = topic_audit.summarize_schema_usage(log, registry_df)
    expected = [(1, 1, "current"), (2, 3, "outdated"), (5, 1, "unknown")]
    assert values(usage_df, "schema_id", "messages", "status") == expected
    assert values(
        topic_audit.get_latest_schemas(registry_df), "version", "schema_id", "versions"
    ) == [(10, 1, 2), (11, 5, 1)]


def test_entry_close_is_from_prior_day_within_seven_days(spark):
    mentions_df = mentions(
        spark,
        ("2024-03-04 23:59", {}),
        ("2024-03-05", {}),
        ("2024-03-11 23:59", {}),
        ("2024-03-12", {}),
    )
    returns_df = returns.with_forward_returns(
        mentions_df, make_bars_from_closes(spark, {0: 8.0, 1: 0.0, 20: 10.0}), [1, 2]
    )
    matched = (8.0, 0.25, None)
    unmatched = (None, None, None)
    actual = values(returns_df, "id", "entry_close", "return_1", "return_2")
    assert [row[1:] for row in actual] == [unmatched, matched, matched, unmatched]


def test_author_hit_rate_requires_five_non_neutral_calls(spark):
    labels_by_author = {
        "ann": ["Positive"] * 4 + ["Negative"],
        "bob": ["Positive"] * 4 + ["Neutral"],
    }
    rows = [
        ("2024-03-05", {"author": author, "title_label": label})
        for author in labels_by_author
        for label in labels_by_author[author]
    ]
    hit_rates_df = returns.compute_author_hit_rates(
        mentions(spark, *rows),
        make_bars_from_closes(spark, {0: 8.0, 1: 10.0}),
        horizon=1,
    )
    assert values(hit_rates_df, "author", "calls", "hits", "mean_gain") == [
        ("ann", 5, 4, 0.15)
    ]


def test_sentiment_joins_next_return_within_seven_days(spark):
    rows = [
        ("QV", MONDAY + timedelta(n), sentiment, 1)
        for n, sentiment in {0: 1.0, 1: 0.5, 2: -1.0}.items()
    ]
    sentiment_df = spark.createDataFrame(
        rows, "ticker string, day date, net_sentiment double, posts long"
    )
    correlations_df = returns.correlate_sentiment_with_returns(
        sentiment_df,
        make_bars_from_closes(spark, {0: 8.0, 1: 10.0, 9: 5.0}),
        min_days=2,
    )
    assert values(correlations_df, "days", "sentiment_corr", "attention_corr") == [
        (2, pytest.approx(1), None)
    ]


def test_return_volatility_and_drawdown(spark):
    risk_df = returns.compute_risk_metrics(
        make_bars_from_closes(spark, {0: 8.0, 1: 12.0, 2: 6.0})
    )
    expected = pytest.approx((2, -0.25, (0.5 * 252) ** 0.5, 0.5, 1))
    assert values(
        risk_df, "returns", "total_return", "volatility", "max_drawdown", "beta"
    ) == [expected]


def test_schema_drift_flags_added_and_removed_fields_beyond_sixty_days(spark):
    snapshots = {
        "2024-01-01": {},
        "2024-03-01": {"on_day_60": 1},
        "2024-03-01 00:00:01": {"later": 1},
    }
    snapshots["2024-04-30 00:00:01"] = {}
    fields_df = stock_fields(
        spark, *(("QV", time, fields) for time, fields in snapshots.items())
    )
    expected = [
        ("later", True, False),
        ("on_day_60", False, True),
        ("quoteType", False, False),
    ]
    assert (
        values(
            profile_reports.detect_schema_drift(fields_df), "field", "is_new", "is_gone"
        )
        == expected
    )


def test_reverted_value_creates_new_version(spark):
    fields_df = stock_fields(
        spark,
        *(
            ("QV", f"2024-01-0{n}", {"sector": sector})
            for n, sector in enumerate("AABA", 1)
        ),
    )
    expected = [
        (1, "A", at("2024-01-03"), 2),
        (2, "B", at("2024-01-04"), 1),
        (3, "A", None, 1),
    ]
    assert (
        values(
            profile_reports.build_change_history(fields_df),
            "version",
            "value",
            "valid_to",
            "records",
        )
        == expected
    )


def test_sector_median_with_even_count_and_market_cap_weighted_yield(spark):
    stocks = {
        "A": (30, 10, 0.1),
        "B": (30, 20, None),
        "C": (10, 50, 0.5),
        "D": (0, 99, 0.9),
        "E": (None, 0, None),
    }
    field_names = ("marketCap", "trailingPE", "dividendYield")
    fields_df = stock_fields(
        spark,
        *(
            (symbol, "2024-01-01", dict(zip(field_names, stocks[symbol])))
            for symbol in stocks
        ),
    )
    sectors_df = profile_reports.compare_sectors(get_current_fields(fields_df))
    assert values(sectors_df, *sectors_df.columns) == [("Unknown", 5, 70, 35, 0.2, "A")]


def test_sector_change_takes_effect_at_exact_timestamp(spark):
    fields_df = stock_fields(
        spark,
        ("QV", "2024-03-02", {"sector": "Old"}),
        ("QV", "2024-03-05", {"sector": "New"}),
    )
    mentions_df = mentions(
        spark,
        ("2024-03-01", {}),
        ("2024-03-04 23:59:59", {}),
        ("2024-03-05", {}),
        ("2024-03-31", {}),
    )
    attention_df = attention.monthly_sector_attention(mentions_df, fields_df)
    assert values(attention_df, "sector", "mentions", "share") == [
        ("New", 2, 0.5),
        ("Old", 1, 0.25),
        ("Unknown", 1, 0.25),
    ]


def test_daily_sentiment_splits_days_at_midnight(spark):
    rows = [
        ("2024-03-04", "Positive", 3),
        ("2024-03-04 23:59:59", "Neutral", None),
        ("2024-03-05", "Negative", -2),
    ]
    mentions_df = mentions(
        spark,
        *(
            (time, {"title_label": label, "score": score, "author": "ann"})
            for time, label, score in rows
        ),
    )
    expected = [(MONDAY, 2, 1, 3, 0.5), (date(2024, 3, 5), 1, 1, -2, -1)]
    assert (
        values(
            attention.daily_sentiment(mentions_df),
            "day",
            "posts",
            "authors",
            "total_score",
            "net_sentiment",
        )
        == expected
    )


def test_spike_requires_five_posts_and_uses_28_day_lookback(spark):
    mentions_df = mentions(
        spark,
        *[("2024-01-31", {})] * 4,
        *[("2024-02-01", {})] * 2,
        *[("2024-02-29", {})] * 5,
    )
    assert values(
        attention.detect_mention_spikes(mentions_df), "posts", "prior_posts", "lift"
    ) == [(5, 2, 70)]
    assert [
        attention.detect_mention_spikes(mentions_df, min_lift=lift).count()
        for lift in (70, 71)
    ] == [1, 0]


def test_weekend_posts_roll_to_monday_and_count_in_five_row_window(spark):
    mentions_df = mentions(
        spark, ("2024-03-08", {}), ("2024-03-09", {}), ("2024-03-10", {})
    )
    panel_df = attention.daily_panel(
        mentions_df, make_bars_from_closes(spark, {0: 5.0, 60: 5.0})
    ).filter("posts_5d > 0")
    actual = [
        (day.day, *counts)
        for day, *counts in values(panel_df, "date", "posts", "posts_5d")
    ]
    assert actual == [
        (8, 1, 1),
        (11, 2, 3),
        (12, 0, 3),
        (13, 0, 3),
        (14, 0, 3),
        (15, 0, 2),
    ]


@pytest.mark.parametrize(("days_later", "expected"), [(7, (False, 1)), (8, (True, 0))])
def test_screener_flags_stale_prices_at_eight_days_and_counts_posts_over_thirty_days(
    spark, days_later, expected
):
    today = MONDAY + timedelta(60 + days_later)
    post = (str(MONDAY + timedelta(38)), {})
    screener_df = attention.screener(
        make_bars_from_closes(spark, {0: 5.0, 60: 6.0}),
        mentions(spark, post),
        lit(today),
    )
    assert values(screener_df, "stale", "posts_30d", "zone") == [
        (*expected, "overbought")
    ]


def test_cards_render_nulls_as_strings(spark):
    post = (
        "2024-03-04 09:05",
        {"title_label": "Positive", "title_score": 66.67, "score": -3},
    )
    assert tuple(cards(mentions(spark, post)).first())[2:] == (
        "",
        "Positive, 66.67 %",
        "",
        "2024-03-04 09:05:00",
        "-3",
        "None",
        "None",
        "",
    )


def test_ticker_list_is_sorted_by_code_point(spark):
    tickers_df = ticker_list(
        mentions(spark, *(("2024-03-04", {"ticker": ticker}) for ticker in "aZZBBB"))
    )
    expected = [("B", 3, 1, 1, True), ("Z", 2, 2, 4, False), ("a", 1, 3, 6, False)]
    assert values(tickers_df, *tickers_df.columns) == expected


def test_top_posts_are_ranked_by_score_then_comments_then_id(spark):
    engagement = [(None, 9), (5, None), (5, 1), (5, 1), (-1, 0), (6, 0)]
    mentions_df = mentions(
        spark,
        *(
            ("2024-03-04", {"score": score, "num_comments": num_comments})
            for score, num_comments in engagement
        ),
    )
    assert [
        post_id
        for _, post_id in values(get_top_posts_per_ticker(mentions_df), "rank", "id")
    ] == ["p05", "p02", "p03", "p01", "p04"]


def test_top_posts_window_start_is_inclusive(spark):
    times = {"newest": "10:00:00", "edge": "09:00:00", "older": "08:59:59"}
    rows = [
        make_post_row(post_id, created=f"2024-03-01 {time}", score=n)
        for n, (post_id, time) in enumerate(times.items())
    ]
    top_posts_df = get_top_posts(
        make_dataframe(spark, tables.FORUM_POSTS, rows), ["hour", "day"], limit=1
    )
    assert values(top_posts_df, "time_filter", "id") == [
        ("day", "older"),
        ("hour", "edge"),
    ]


def test_symbol_is_ambiguous_with_at_least_ten_posts_and_under_25_percent_cashtags(
    spark,
):
    titles = ["A"] * 10 + ["B"] * 9 + ["C"] * 9 + ["$C"] * 3 + ["$SIXSIX $SEVENSE NOPE"]
    posts_df = make_dataframe(
        spark,
        tables.FORUM_POSTS,
        [make_post_row(str(n), title=title) for n, title in enumerate(titles)],
    )
    dictionary = SymbolDictionary.from_listing(
        make_dataframe(spark, tables.LISTED_SYMBOLS, [{"symbol": s} for s in "ABC"])
    )
    expected = [("A", "ambiguous"), ("B", "ok"), ("C", "ok"), ("SIXSIX", "unlisted")]
    assert (
        values(audit_dictionary(posts_df, dictionary), "token", "verdict") == expected
    )


def test_scorer_precision_and_recall(spark):
    labeled_examples = [
        ("good", "positive"),
        ("good", "negative"),
        ("so", "positive"),
        ("good", "positive"),
        ("good", "unsure"),
    ]
    sentences_df = make_dataframe(
        spark,
        tables.LABELED_SENTENCES,
        [{"sentence": text, "label": label} for text, label in labeled_examples],
    )
    scorer = WordListScorer(
        make_dataframe(spark, tables.SENTIMENT_WORDS, [{"word": "good", "polarity": 1}])
    )
    expected = [("negative", None, 0), ("neutral", 0, None), ("positive", 2 / 3, 2 / 3)]
    assert (
        values(evaluate_scorer(sentences_df, scorer), "label", "precision", "recall")
        == expected
    )


def test_range_presets_include_start_date(spark):
    closes = {
        (2023, 12, 31): 1.0,
        (2024, 1, 1): 2.0,
        (2024, 2, 28): 4.0,
        (2024, 2, 29): 5.0,
        (2024, 3, 31): 10.0,
    }
    bars_df = make_dataframe(
        spark,
        tables.PRICE_BARS,
        [make_bar_row("QV", date(*day), close) for day, close in closes.items()],
    )
    expected = [("1m", 2, 1), ("1y", 5, 9), ("6m", 5, 9), ("all", 5, 9), ("ytd", 4, 4)]
    assert (
        values(
            compute_preset_ranges(bars_df).withColumn("preset", lower("preset")),
            "preset",
            "days",
            "change",
        )
        == expected
    )


def test_ticker_eligibility_requires_34_weekdays(spark):
    rows = [
        make_bar_row(str(count), day, 5.0)
        for count in (33, 34)
        for day in generate_weekdays(MONDAY, count)[:: count - 1]
    ]
    eligibility_df = compute_eligibility(make_dataframe(spark, tables.PRICE_BARS, rows))
    assert values(eligibility_df, "bars", "series_rows", "eligible") == [
        (2, 33, False),
        (2, 34, True),
    ]


def test_true_range_includes_gap_from_previous_close(spark):
    indicators_df = with_indicators(
        make_bars_from_closes(spark, {0: 10.0, 1: 10.5, 2: 20.0, 3: None, 4: 15.0}),
        atr(),
    )
    assert [row[1] for row in values(indicators_df, "date", "true_range")] == [
        None,
        2,
        10.5,
        None,
        6,
    ]
