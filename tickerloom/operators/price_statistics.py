"""Highs, lows and candles over calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    when,
)

from tickerloom.operators.bars import in_calendar_period

STATISTIC_PERIODS = ("year", "month", "week")
# Maps each chart range preset to its period.
RANGE_PRESETS = {"1m": "1mo", "6m": "6mo", "YTD": "ytd", "1y": "1y", "all": "max"}


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the calendar ``year``, ``month`` and ``day`` and the ISO ``week`` of ``date``."""
    return df.selectExpr(
        "*",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "weekofyear(date) AS week",
    )


def compute_close_extremes(prices: DataFrame) -> DataFrame:
    """Compute each ticker's highest and lowest close by year, month and week in a single pass.

    Weeks use ISO numbering but are grouped by calendar year, so the last days of December can fall into
    week 1 of the same year. Use ``aggregate_weekly_candles`` for true ISO weeks.
    """
    return (
        with_date_parts(prices)
        .selectExpr(
            "*",
            "stack(3, 'year', 0, 'month', month, 'week', week) AS (period, period_no)",
        )
        .groupBy("ticker", "period", "year", "period_no")
        .agg(F.max("close").alias("high"), F.min("close").alias("low"))
    )


def aggregate_weekly_candles(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into one candle per ticker and ISO week (Monday to Sunday)."""
    return bars.groupBy(
        "ticker",
        expr("extract(YEAROFWEEK FROM date) AS iso_year"),
        expr("weekofyear(date) AS iso_week"),
        expr("date_sub(date, weekday(date)) AS week_start"),
    ).agg(
        expr("min_by(open, date) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr("max_by(close, date) FILTER (WHERE close IS NOT NULL) AS close"),
        F.sum("volume").alias("volume"),
        F.max("close").alias("close_high"),
        F.min("close").alias("close_low"),
        count("*").alias("bars"),
    )


def compute_rolling_range(bars: DataFrame, lookback_days: int = 363) -> DataFrame:
    """Compute the highest and lowest close over each bar and the prior ``lookback_days``, flagging new highs and lows.

    Spark recomputes a sliding window frame for every row. Splitting dates into blocks of ``lookback_days`` days
    avoids that: a bar's lookback window is a prefix of its own block plus a suffix of the previous one,
    and both are running aggregates.
    """
    block_rows = bars.filter("close IS NOT NULL").selectExpr(
        "ticker",
        "date",
        "close",
        f"pmod(unix_date(date), {lookback_days:d}) AS day",
        f"floor(unix_date(date) / {lookback_days:d}) AS own_block",
        "explode(array(0, 1)) AS shift",
    )
    block_window = Window.partitionBy("ticker", "block")
    prefix_window = block_window.orderBy("day").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("day")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    block_close = expr("IF(shift = 0, close, NULL)")
    prev_block_close = expr("IF(shift = 1, close, NULL)")
    return (
        block_rows.withColumn("block", expr("own_block + shift"))
        .select(
            "*",
            greatest(
                F.max(block_close).over(prefix_window),
                F.max(prev_block_close).over(suffix_window),
            ).alias("high_before"),
            least(
                F.min(block_close).over(prefix_window),
                F.min(prev_block_close).over(suffix_window),
            ).alias("low_before"),
        )
        .filter("shift = 0")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "greatest(close, high_before) AS high_52w",
            "least(close, low_before) AS low_52w",
            "(close > high_before) IS TRUE AS new_high",
            "(close < low_before) IS TRUE AS new_low",
        )
    )


def compute_preset_ranges(prices: DataFrame) -> DataFrame:
    """Compute the date range, price range and price change for each preset, relative to the ticker's last date."""
    matching_presets = array(
        *(
            when(in_calendar_period(period, col("end_date")), name)
            for name, period in RANGE_PRESETS.items()
        )
    )
    close_filter = "FILTER (WHERE close IS NOT NULL)"
    return (
        prices.withColumn("end_date", F.max("date").over(Window.partitionBy("ticker")))
        .withColumn("preset", explode(matching_presets))
        .filter("preset IS NOT NULL")
        .groupBy("ticker", "preset")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            expr(
                f"try_divide(max_by(close, date) {close_filter}, min_by(close, date) {close_filter}) - 1 AS change"
            ),
        )
    )
