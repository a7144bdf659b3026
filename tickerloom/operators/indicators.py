"""Technical indicators over a daily price series. Rows with a null close are skipped and get null indicators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    lag,
    max_by,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.functions.smoothing import (
    Smoother,
    append_smoothed,
    exponential_average,
    wilder_average,
)
from tickerloom.operators.bars import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    ticker_date_window,
    current_bars,
    fill_business_days,
    in_calendar_period,
    run_date,
)

INDICATOR_COLUMNS = (
    "rsi",
    "macd_hist",
    "ema_21",
    "ema_50",
    "ema_200",
    "atr",
    "bb_lower",
    "bb_mid",
    "bb_upper",
)
# The MACD histogram first has a value on the 34th row; shorter series are excluded from the indicator table.
MIN_SERIES_ROWS = 34
OVERBOUGHT, OVERSOLD = 70, 30

# Each signal triggers when its gap expression turns positive.
SIGNAL_GAPS = {
    "overbought": f"rsi - {OVERBOUGHT}",
    "oversold": f"{OVERSOLD} - rsi",
    "golden_cross": "ema_50 - ema_200",
    "death_cross": "ema_200 - ema_50",
    "macd_up": "macd_hist",
    "macd_down": "-macd_hist",
    "above_band": "close - bb_upper",
    "below_band": "bb_lower - close",
}
# Gaps up to this threshold are treated as floating-point noise.
SIGNAL_THRESHOLD = 1e-6

# Rows with a null close go in a separate window partition so they do not affect the priced series.
_SERIES_WINDOW = "PARTITION BY ticker, unpriced ORDER BY date"


@dataclass(frozen=True)
class Indicator:
    """A three-stage indicator definition, where each stage maps column names to their computations.

    ``inputs`` and ``outputs`` are SQL expressions that may reference ``position`` (zero-based) and ``previous_close``.
    ``smoothed`` holds the recursive moving averages computed between those two stages.
    """

    outputs: Mapping[str, str]
    inputs: Mapping[str, str] = field(default_factory=dict)
    smoothed: Mapping[str, Smoother] = field(default_factory=dict)


def _wilder_smoother(source_column: str, length: int) -> Smoother:
    return lambda get_column: wilder_average(
        get_column(source_column), get_column("position"), length
    )


def _exponential_smoother(length: int) -> Smoother:
    return lambda get_column: exponential_average(
        get_column("close"), get_column("position"), length
    )


def rsi(length: int = 14) -> Indicator:
    """Define the relative strength index: gains as a percentage of recent price movement, null until the price changes."""
    return Indicator(
        inputs={
            "gain": "greatest(close - previous_close, 0)",
            "move": "abs(close - previous_close)",
        },
        smoothed={
            "mean_gain": _wilder_smoother("gain", length),
            "mean_move": _wilder_smoother("move", length),
        },
        outputs={"rsi": "100 * try_divide(mean_gain, mean_move)"},
    )


def ema(*lengths: int) -> Indicator:
    """Define exponential moving averages of the close."""
    smoothers = {f"ema_{length}": _exponential_smoother(length) for length in lengths}
    return Indicator(smoothed=smoothers, outputs={name: name for name in smoothers})


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""

    def compute_signal_line(get_column):
        return exponential_average(
            get_column("fast") - get_column("slow"),
            get_column("position") - (slow - 1),
            signal,
        )

    return Indicator(
        smoothed={
            "fast": _exponential_smoother(fast),
            "slow": _exponential_smoother(slow),
            "signal_line": compute_signal_line,
        },
        outputs={
            "macd": "fast - slow",
            "macd_signal": "signal_line",
            "macd_hist": "fast - slow - signal_line",
        },
    )


def atr(length: int = 14) -> Indicator:
    """Define the true range and average true range. A null high or low falls back to the close."""
    high, low = "nvl(high, close)", "nvl(low, close)"
    true_range_sql = f"greatest(abs({high} - {low}), abs({high} - previous_close), abs({low} - previous_close))"
    return Indicator(
        inputs={"true_range": f"IF(previous_close IS NULL, NULL, {true_range_sql})"},
        smoothed={"atr": _wilder_smoother("true_range", length)},
        outputs={"true_range": "true_range", "atr": "atr"},
    )


def bollinger(length: int = 20, num_stddevs: float = 2.0) -> Indicator:
    """Define Bollinger Bands: a moving average plus and minus ``num_stddevs`` population standard deviations."""
    rolling_window = f"OVER ({_SERIES_WINDOW} ROWS {length - 1:d} PRECEDING)"
    return Indicator(
        inputs={
            "band_mid": f"IF(position >= {length - 1:d}, avg(close) {rolling_window}, NULL)",
            "band_width": f"{num_stddevs}D * stddev_pop(close) {rolling_window}",
        },
        outputs={
            "bb_lower": "band_mid - band_width",
            "bb_mid": "band_mid",
            "bb_upper": "band_mid + band_width",
        },
    )


def with_indicators(series: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add indicator columns to a series with one row per ticker and date.

    All indicators share one sort and at most one ``mapInArrow`` pass, and a series that is already
    partitioned by ticker is not shuffled again.
    """
    input_exprs = [
        f"{sql} AS {name}"
        for indicator in indicators
        for name, sql in indicator.inputs.items()
    ]
    output_exprs = [
        f"{sql} AS {name}"
        for indicator in indicators
        for name, sql in indicator.outputs.items()
    ]
    smoothers = {
        name: smoother
        for indicator in indicators
        for name, smoother in indicator.smoothed.items()
    }
    df = (
        series.selectExpr("*", "close IS NULL AS unpriced")
        .selectExpr(
            "*",
            f"row_number() OVER ({_SERIES_WINDOW}) - 1 AS position",
            f"lag(close) OVER ({_SERIES_WINDOW}) AS previous_close",
        )
        .selectExpr("*", *input_exprs)
    )
    if smoothers:
        df = df.sortWithinPartitions("ticker", "unpriced", "date").drop(
            "unpriced", "previous_close"
        )
        schema = StructType(
            [*df.schema, *(StructField(name, DoubleType()) for name in smoothers)]
        )
        df = df.mapInArrow(lambda batches: append_smoothed(batches, smoothers), schema)
    return df.selectExpr(*series.columns, *output_exprs)


def get_eligible_series(bars: DataFrame) -> DataFrame:
    """Return forward-filled bars for tickers with at least ``MIN_SERIES_ROWS`` business days of history."""
    return (
        fill_business_days(bars)
        .withColumn("series_rows", count("*").over(Window.partitionBy("ticker")))
        .filter(f"series_rows >= {MIN_SERIES_ROWS}")
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS)
    )


def build_indicator_table(bars: DataFrame) -> DataFrame:
    """Return the eligible series with the nine standard indicator columns."""
    indicators = with_indicators(
        get_eligible_series(bars), rsi(), macd(), ema(21, 50, 200), atr(), bollinger()
    )
    return indicators.select(*BAR_KEY, *BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)


def get_latest_rows(series: DataFrame) -> DataFrame:
    """Return each ticker's latest row, with the ticker's row count as ``series_rows``."""
    latest_values = (
        max_by(column, "date").alias(column)
        for column in series.columns
        if column != "ticker"
    )
    return series.groupBy("ticker").agg(*latest_values, count("*").alias("series_rows"))


def compute_eligibility(raw_bars: DataFrame, period: str = "1y") -> DataFrame:
    """Flag whether each ticker has enough history in a calendar period for the indicator table."""
    in_period = in_calendar_period(period, run_date(raw_bars))
    bar_counts = raw_bars.groupBy("ticker").agg(
        count_distinct(when(in_period, col("date"))).alias("bars")
    )
    series_counts = (
        fill_business_days(current_bars(raw_bars.filter(in_period)))
        .groupBy("ticker")
        .agg(count("*").alias("series_rows"), count("close").alias("close_rows"))
    )
    return (
        bar_counts.join(series_counts, "ticker", "left")
        .fillna(0)
        .selectExpr(
            "*",
            f"series_rows >= {MIN_SERIES_ROWS} AS eligible",
            "close_rows >= 200 AS has_ema_200",
        )
    )


def with_triggered_signals(indicators: DataFrame) -> DataFrame:
    """Drop rows with a null close and add a ``fired`` array of the signals triggered on each row."""
    states = {
        name: expr(f"{gap} > {SIGNAL_THRESHOLD}") for name, gap in SIGNAL_GAPS.items()
    }
    triggered = array(
        *(
            when(col(name) & ~lag(name).over(ticker_date_window()), name)
            for name in SIGNAL_GAPS
        )
    )
    return (
        indicators.filter("close IS NOT NULL")
        .withColumns(states)
        .withColumn("fired", array_compact(triggered))
    )


def detect_signals(indicators: DataFrame) -> DataFrame:
    """Return one row per ticker, date and triggered signal."""
    return with_triggered_signals(indicators).selectExpr(
        "ticker", "date", "explode(fired) AS signal", "close"
    )
