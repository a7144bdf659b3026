"""Tests for the backtest operators on synthetic prices and posts."""

from datetime import date

import pytest

from tests.building import at, make_bar_row, make_dataframe
from tickerloom.operators.backtests import (
    daily_results,
    sentiment_positions,
    orders_to_trades,
)
from tickerloom.sources.tables import PRICE_BARS


def test_orders_fill_at_the_next_price_and_only_one_trade_is_open(spark):
    daily_signals = [
        (9, False),
        (1, True),
        (10, True),
        (8, None),
        (0, False),
        (12, False),
        (3, True),
        (20, None),
        (15, False),
    ]
    rows = [
        ("QV", "rule", date(2024, 1, day), float(close), buy)
        for day, (close, buy) in enumerate(daily_signals, 1)
    ]
    orders_df = spark.createDataFrame(
        rows, "ticker string, strategy string, date date, close double, buy boolean"
    )
    trades = [
        (
            row.trade_no,
            row.entry_date.day,
            row.exit_date.day,
            row.is_open,
            row.gain,
            row.worst_loss,
        )
        for row in orders_to_trades(orders_df).orderBy("trade_no").collect()
    ]
    assert trades == [
        pytest.approx((1, 3, 6, False, 0.2, 0.2)),
        pytest.approx((2, 8, 9, True, -0.25, 0.25)),
    ]


def test_sentiment_signal_lasts_seven_days_after_fetch_and_equity_stays_zero_after_total_loss(
    spark,
):
    post_rows = [
        ("UP", at("2024-01-01 23:59"), "Positive"),
        ("DOWN", at("2024-01-09"), "Negative"),
    ]
    posts_df = spark.createDataFrame(
        post_rows, "ticker string, fetched_at timestamp, title_label string"
    )
    closes = {
        "UP": {1: 1, 2: 10, 8: 20, 9: 15, 10: 99},
        "DOWN": {10: 1, 11: 3, 30: 1.5},
    }
    bars = [
        make_bar_row(ticker, date(2024, 1, day), float(close))
        for ticker in closes
        for day, close in closes[ticker].items()
    ]
    results = (
        daily_results(
            sentiment_positions(posts_df, make_dataframe(spark, PRICE_BARS, bars))
        )
        .orderBy("date")
        .collect()
    )
    assert [(row.date.day, *row[1:]) for row in results] == [
        (8, 1, 0, 1, 2, 0),
        (9, 1, 0, -0.25, 1.5, 0.25),
        (11, 0, 1, -2, 0, 1),
        (30, 0, 1, 0.5, 0, 1),
    ]
