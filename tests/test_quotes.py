"""Tests for fetching quotes, using synthetic responses served from file URLs."""

import io
import json
from datetime import date
from urllib.error import HTTPError

import pytest

from tests.building import make_post_row, generate_weekdays, write_tables
from tickerloom.plans.quotes import fetch_quotes
from tickerloom.plans.stocks import run_stocks_job
from tickerloom.sources import quotes
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS


def test_fetched_quotes_feed_stocks_job_and_failures_are_isolated_per_ticker(
    spark, store, tmp_path
):
    symbols = ["Q#V", "GONE", "BUSY", "SILENT"]
    data_dir = write_tables(
        tmp_path / "data",
        forum_posts=[make_post_row("a", title=" ".join(symbols[:3]))],
        listed_symbols=[{"symbol": symbol} for symbol in symbols],
    )
    history = [
        {"date": str(day), "close": 5, "volume": 10}
        for day in generate_weekdays(date(2024, 1, 1), 40)
    ]
    (tmp_path / "Q#V-1y.json").write_text(json.dumps(history))
    (tmp_path / "Q#V.json").write_text('{"quoteType": "EQUITY"}')
    (tmp_path / "BUSY-1y.json").write_text("Too many requests")
    locations = {
        "bars": str(tmp_path / "bars"),
        "profiles": str(tmp_path / "profiles"),
        "store": store.location,
    }
    locations |= {
        "posts": FORUM_POSTS.location(data_dir),
        "listing": LISTED_SYMBOLS.location(data_dir),
    }

    base_url = tmp_path.as_uri()
    report_df = fetch_quotes(
        spark,
        history_url=base_url + "/{ticker}-{period}.json",
        profile_url=base_url + "/{ticker}.json",
        **locations
    )
    assert {
        row.ticker: (row.bar_count, row.history_error, row.profile_error)
        for row in report_df.collect()
    } == {
        "Q#V": (40, None, None),
        "GONE": (0, "not found", "not found"),
        "BUSY": (0, "no bars in the answer", "not found"),
    }
    assert run_stocks_job(spark, **locations).count() == 40
    assert [row.symbol for row in store.wide_profiles["stock"].read().collect()] == [
        "Q#V"
    ]


@pytest.mark.parametrize(
    ("statuses", "answer"),
    [
        ([429, 503, 200], ("body", None)),
        ([500, 500, 500], (None, "HTTP 500")),
        ([403], (None, "HTTP 403")),
    ],
)
def test_retries_only_transient_errors(monkeypatch, statuses, answer):
    pending_statuses = statuses * 2

    def fake_urlopen(url, timeout):
        status = pending_statuses.pop(0)
        if status != 200:
            raise HTTPError(url, status, "made up", None, None)
        return io.BytesIO(b"body")

    monkeypatch.setattr(quotes, "urlopen", fake_urlopen)
    assert (
        quotes.QuoteService("history", "profile", backoff_seconds=0).ask("QV", "1y")
        == answer * 2
    )
    assert pending_statuses == []
