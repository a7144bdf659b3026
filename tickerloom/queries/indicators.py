"""Reports on technical indicators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.operators import indicators
from tickerloom.operators.backtests import indicator_trades
from tickerloom.operators.bars import BAR_KEY, price_history
from tickerloom.operators.dashboard import chart_series
from tickerloom.queries import inputs
from tickerloom.sources.store import INDICATOR_SCHEMA
from tickerloom.sources.tables import PRICE_BARS


def _compute_single_indicator(
    spark: SparkSession, data_dir: str, indicator: indicators.Indicator, *prices: str
) -> DataFrame:
    series = inputs.series(spark, data_dir).select(*BAR_KEY, *prices)
    return indicators.with_indicators(series, indicator).drop(*prices)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index."""
    return _compute_single_indicator(spark, data_dir, indicators.rsi(14), "close")


def ema_21_50_200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages over 21, 50 and 200 days."""
    return _compute_single_indicator(
        spark, data_dir, indicators.ema(21, 50, 200), "close"
    )


def macd_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return _compute_single_indicator(spark, data_dir, indicators.macd(), "close")


def atr_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its 14-day average."""
    return _compute_single_indicator(
        spark, data_dir, indicators.atr(14), "high", "low", "close"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day moving average with bands at two standard deviations."""
    return _compute_single_indicator(spark, data_dir, indicators.bollinger(), "close")


def indicators_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all indicators over every ticker's full price history."""
    return inputs.indicators(spark, data_dir)


def indicator_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tickers have enough history in the last year to compute indicators."""
    return indicators.compute_eligibility(PRICE_BARS.load(spark, data_dir))


def indicators_upsert(
    spark: SparkSession, data_dir: str, second_load: datetime = inputs.SECOND_LOAD_START
) -> DataFrame:
    """Upsert two successive one-year refreshes, and return the indicator table with the run that wrote each row."""
    fetched_bars = PRICE_BARS.load(spark, data_dir)
    first_load_bars, _ = inputs.split_loads(fetched_bars, second_load)
    table = inputs.create_scratch_store(spark).table(
        "indicators", BAR_KEY, f"{INDICATOR_SCHEMA}, run_no int"
    )
    for run_no, bars in enumerate([first_load_bars, fetched_bars], start=1):
        table.upsert(
            indicators.build_indicator_table(price_history(bars, "1y")).withColumn(
                "run_no", lit(run_no)
            )
        )
    return table.read()


def indicator_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data series for every chart, with rounded values and colors."""
    return chart_series(inputs.indicators(spark, data_dir))


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an indicator crosses a threshold, a moving average or a band."""
    return indicators.detect_signals(inputs.indicators(spark, data_dir))


def indicator_backtest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four indicator trading rules, and return each trade with its gain and worst unrealized loss."""
    return indicator_trades(inputs.indicators(spark, data_dir))
