"""Tests for calendars, periods and indicators using synthetic price bars."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_bar_row, make_dataframe, generate_weekdays
from tickerloom.functions.smoothing import exponential_average, wilder_average
from tickerloom.operators.bars import (
    current_bars,
    fill_business_days,
    price_history,
    detect_price_adjustments,
)
from tickerloom.operators.dashboard import chart_series
from tickerloom.operators.indicators import build_indicator_table, detect_signals
from tickerloom.operators.price_statistics import (
    compute_close_extremes,
    aggregate_weekly_candles,
    compute_rolling_range,
)
from tickerloom.sources.store import INDICATOR_SCHEMA
from tickerloom.sources.tables import PRICE_BARS

MULTI_SERIES_STRATEGY = st.lists(
    st.lists(st.floats(0, 1e4), min_size=1, max_size=70), min_size=1, max_size=4
)


def _make_current_bars(spark, rows):
    return current_bars(make_dataframe(spark, PRICE_BARS, rows))


def _smooth_all(smooth_fn, series, length):
    return smooth_fn(
        np.concatenate(series),
        np.concatenate([np.arange(len(values)) for values in series]),
        length,
    )


@settings(deadline=None, database=None)
@given(MULTI_SERIES_STRATEGY, st.integers(1, 30))
def test_exponential_average_matches_recursive_formula(series, length):
    expected = []
    for values in series:
        average = np.nan
        for count, value in enumerate(values, start=1):
            average = (
                np.mean(values[:length])
                if count == length
                else average + 2 / (length + 1) * (value - average)
            )
            expected.append(average)
    np.testing.assert_allclose(
        _smooth_all(exponential_average, series, length),
        expected,
        rtol=1e-11,
        atol=1e-9,
    )


@settings(deadline=None, database=None)
@given(MULTI_SERIES_STRATEGY, st.integers(1, 30))
def test_wilder_average_matches_pandas(series, length):
    series = [[np.nan, *values] for values in series]
    expected = [
        pd.Series(values).ewm(alpha=1 / length, min_periods=length).mean()
        for values in series
    ]
    np.testing.assert_allclose(
        _smooth_all(wilder_average, series, length), np.concatenate(expected), atol=1e-9
    )


def test_forward_fill_copies_whole_bars_and_is_idempotent(spark):
    closes = {4: 1.0, 6: 2.0, 9: None, 11: 4.0}
    rows = [
        make_bar_row("QV", date(2024, 1, day), close) for day, close in closes.items()
    ]
    filled_df = fill_business_days(
        _make_current_bars(
            spark, [*rows, make_bar_row("SATURDAY", date(2024, 1, 6), 1.0)]
        )
    )
    expected = [(4, 1.0), (5, 1.0), (8, 2.0), (9, None), (10, None), (11, 4.0)]
    for df in (filled_df, fill_business_days(filled_df)):
        assert [
            (row.date.day, row.close) for row in df.orderBy("date").collect()
        ] == expected


@pytest.mark.parametrize(
    ("period", "first"),
    [
        ("1d", date(2024, 5, 31)),
        ("5d", date(2024, 5, 27)),
        ("3mo", date(2024, 2, 29)),
        ("ytd", date(2024, 1, 1)),
    ],
)
def test_periods_are_relative_to_latest_date(spark, period, first):
    days = [
        day
        for day in generate_weekdays(date(2023, 12, 1), 200)
        if day <= date(2024, 5, 31)
    ]
    history_df = price_history(
        make_dataframe(
            spark, PRICE_BARS, [make_bar_row("QV", day, 1.0) for day in days]
        ),
        period,
    )
    assert sorted(row.date for row in history_df.collect()) == [
        day for day in days if day >= first
    ]


def test_unknown_period_raises_value_error(spark):
    with pytest.raises(ValueError, match="period must be"):
        price_history(make_dataframe(spark, PRICE_BARS, []), "fortnight")


def test_indicators_handle_short_and_flat_histories(spark):
    days = generate_weekdays(date(2024, 1, 1), 40)
    rows = [make_bar_row("SHORT", day, 5.0 + n) for n, day in enumerate(days[:33])] + [
        make_bar_row("FLAT", day, 0.1) for day in days
    ]
    rows += [make_bar_row("RISING", day, 5.0 + n) for n, day in enumerate(days[:34])]
    indicators_df = build_indicator_table(_make_current_bars(spark, rows))
    by_ticker = dict(list(indicators_df.orderBy("date").toPandas().groupby("ticker")))
    assert by_ticker.keys() == {"FLAT", "RISING"}
    assert by_ticker["RISING"].macd_hist.notna().tolist() == [False] * 33 + [True]
    assert by_ticker["RISING"].rsi.dropna().tolist() == [100.0] * 20
    assert by_ticker["FLAT"].rsi.isna().all()
    assert by_ticker["FLAT"].bb_lower.equals(by_ticker["FLAT"].bb_upper)
    assert detect_signals(indicators_df.where("ticker = 'FLAT'")).isEmpty()


def test_year_end_grouping_by_calendar_and_iso_week(spark):
    bars_df = _make_current_bars(
        spark,
        [
            make_bar_row("QV", date(2024, 1, 2), 1.0),
            make_bar_row("QV", date(2024, 12, 30), 3.0),
        ],
    )
    assert [
        row[2:]
        for row in compute_close_extremes(bars_df).where("period = 'week'").collect()
    ] == [(2024, 1, 3.0, 1.0)]
    assert sorted(row[1:3] for row in aggregate_weekly_candles(bars_df).collect()) == [
        (2024, 1),
        (2025, 1),
    ]


def test_high_expires_from_rolling_range_after_363_days(spark):
    closes = {date(2023, 1, 1): 9.0, date(2023, 12, 30): 2.0, date(2023, 12, 31): 3.0}
    ranges_df = compute_rolling_range(
        _make_current_bars(
            spark, [make_bar_row("QV", day, close) for day, close in closes.items()]
        )
    )
    assert [
        (row.high_52w, row.new_high) for row in ranges_df.orderBy("date").collect()
    ] == [(9, False), (9, False), (3, True)]


def test_distinguishes_split_from_single_bar_correction(spark):
    days = generate_weekdays(date(2024, 1, 1), 6)
    rows = [
        make_bar_row(ticker, day, 10.0 + n)
        for n, day in enumerate(days)
        for ticker in ("SPLIT", "TYPO")
    ]
    rows += [
        make_bar_row("SPLIT", day, (10.0 + n) / 2, "2024-11-02")
        for n, day in enumerate(days)
    ]
    adjustments_df = detect_price_adjustments(
        make_dataframe(
            spark, PRICE_BARS, [*rows, make_bar_row("TYPO", days[0], 1.0, "2024-11-02")]
        )
    )
    assert [(row.ticker, row.ratio, row.bars) for row in adjustments_df.collect()] == [
        ("SPLIT", 2.0, 6)
    ]


@pytest.mark.parametrize(
    ("divisors", "ratios"),
    [([2, 1], [2.0, 0.5]), ([20], [20.0]), ([1, 0.004], [0.004])],
)
def test_detects_exact_split_ratio_from_prices_rounded_to_cents(
    spark, divisors, ratios
):
    rows = [
        make_bar_row(
            "QV", day, round((30 + 0.37 * n) / divisor, 2), f"2024-11-0{fetch_day}"
        )
        for fetch_day, divisor in enumerate([1, *divisors], 1)
        for n, day in enumerate(generate_weekdays(date(2024, 1, 1), 60))
    ]
    adjustments_df = detect_price_adjustments(
        make_dataframe(spark, PRICE_BARS, rows * 2)
    ).orderBy("fetched_at")
    assert [(row.ratio, row.bars) for row in adjustments_df.collect()] == [
        (ratio, 60) for ratio in ratios
    ]


def test_chart_colors_use_rounded_values(spark):
    rows = [
        {
            "date": date(2024, 1, 1),
            "open": 1.0004,
            "close": 1.0001,
            "macd_hist": -0.0004,
        },
        {
            "date": date(2024, 1, 2),
            "open": 1.0006,
            "close": 1.0001,
            "macd_hist": -0.0006,
        },
        {"date": date(2024, 1, 3)},
        {"date": date(2024, 1, 4)},
    ]
    series_df = chart_series(
        spark.createDataFrame(rows, INDICATOR_SCHEMA), hidden_dates=[date(2024, 1, 4)]
    )
    assert [
        (row.open, str(row.macd_hist), row.volume_color, row.macd_color)
        for row in series_df.collect()
    ] == [
        (1.0, "0.0", "green", "green"),
        (1.001, "-0.001", "red", "red"),
        (None, "None", "red", "red"),
    ]
