"""Reports on daily price bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.bars import (
    fill_business_days,
    period_summaries,
    price_history,
    detect_price_adjustments,
)
from tickerloom.operators.mentions import get_mentioned_tickers
from tickerloom.operators.price_statistics import (
    aggregate_weekly_candles,
    compute_preset_ranges,
    compute_rolling_range,
)
from tickerloom.operators.quote_replies import (
    extract_latest_bars,
    summarize_reply_outcomes,
)
from tickerloom.operators.returns import compute_risk_metrics
from tickerloom.plans.merges import merge_bars
from tickerloom.plans.prices import check_bars
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.tables import PRICE_BARS, QUOTE_REPLIES


def bars_upsert(
    spark: SparkSession, data_dir: str, second_load: datetime = inputs.SECOND_LOAD_START
) -> DataFrame:
    """Upsert bars in two batches and return each stored bar with the second batch's merge action."""
    first_batch, second_batch = inputs.split_loads(
        PRICE_BARS.load(spark, data_dir), second_load
    )
    store = inputs.create_scratch_store(spark)
    merge_bars(first_batch, store)
    return merge_bars(second_batch, store)


def bars_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's bars for every quote request period."""
    return period_summaries(PRICE_BARS.load(spark, data_dir))


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's bars, gap-filled to a Monday-to-Friday calendar."""
    return inputs.series(spark, data_dir)


def mentioned_price_history(
    spark: SparkSession, data_dir: str, period: str = "1y"
) -> DataFrame:
    """Return gap-filled bars over ``period`` for mentioned tickers, including series too short for indicators."""
    tickers = get_mentioned_tickers(inputs.mentions(spark, data_dir))
    return fill_business_days(
        price_history(PRICE_BARS.load(spark, data_dir), period, tickers)
    )


def bars_split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fetches that applied a split adjustment to a ticker's price history."""
    return detect_price_adjustments(PRICE_BARS.load(spark, data_dir))


def bars_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, restatements, gaps and invalid bars per ticker."""
    return check_bars(
        spark,
        bars=PRICE_BARS.location(data_dir),
        output=new_scratch_location(spark, "quality"),
    )


def weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into one candle per ticker and ISO week."""
    return aggregate_weekly_candles(inputs.bars(spark, data_dir))


def rolling_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 52-week high and low at each close."""
    return compute_rolling_range(inputs.bars(spark, data_dir))


def range_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics for each of the chart's date range presets."""
    return compute_preset_ranges(inputs.series(spark, data_dir))


def ticker_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, volatility, drawdown and beta per ticker."""
    return compute_risk_metrics(inputs.bars(spark, data_dir))


def quote_reply_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest daily bars from raw quote service responses."""
    return extract_latest_bars(QUOTE_REPLIES.load(spark, data_dir))


def quote_reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize history request outcomes per ticker, including any error in the latest request."""
    return summarize_reply_outcomes(QUOTE_REPLIES.load(spark, data_dir))
