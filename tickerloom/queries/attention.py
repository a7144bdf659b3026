"""Reports that combine forum attention (mention volume) and sentiment with prices and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import attention, returns, sketches
from tickerloom.operators.bars import run_date
from tickerloom.operators.indicators import macd, rsi
from tickerloom.operators.mentions import find_coverage_gaps
from tickerloom.operators.profiles import filter_accepted_profiles, route_profiles
from tickerloom.plans.backtest import run_sentiment_backtest
from tickerloom.plans.reach import update_author_reach
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LISTED_SYMBOLS,
    PRICE_BARS,
    SENTIMENT_WORDS,
    TICKER_PROFILES,
)


def mentions_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentioned tickers that are missing prices or a profile."""
    profiles = filter_accepted_profiles(
        route_profiles(TICKER_PROFILES.load(spark, data_dir))
    )
    return find_coverage_gaps(
        inputs.mentions(spark, data_dir), PRICE_BARS.load(spark, data_dir), profiles
    )


def daily_ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention volume and sentiment per ticker and day."""
    return attention.daily_sentiment(
        inputs.load_scored_mentions(spark, data_dir, "title")
    )


def ticker_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices, indicators, mention volume and sentiment per mentioned ticker and weekday."""
    mentions = inputs.load_scored_mentions(spark, data_dir, "title")
    panel = attention.daily_panel(mentions, inputs.bars(spark, data_dir), rsi(), macd())
    return panel.select(
        "ticker",
        "date",
        "close",
        "volume",
        "rsi",
        "macd_hist",
        "posts",
        "positive",
        "negative",
        "posts_5d",
    )


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a ticker's mention volume is far above its baseline."""
    return attention.detect_mention_spikes(inputs.mentions(spark, data_dir))


def indicator_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest indicators and recent mention volume for every ticker."""
    as_of_date = run_date(PRICE_BARS.load(spark, data_dir))
    return attention.screener(
        inputs.bars(spark, data_dir), inputs.mentions(spark, data_dir), as_of_date
    )


def mention_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns over 1, 5 and 20 trading days for every mention."""
    mentions = inputs.mentions(spark, data_dir).select("ticker", "id", "created_utc")
    return returns.with_forward_returns(mentions, inputs.bars(spark, data_dir)).drop(
        "created_utc"
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily sentiment and mention volume with the next trading day's return."""
    return returns.correlate_sentiment_with_returns(
        daily_ticker_sentiment(spark, data_dir), inputs.bars(spark, data_dir)
    )


def sector_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly mentions per sector, using each ticker's sector as of the mention."""
    return attention.monthly_sector_attention(
        inputs.mentions(spark, data_dir), inputs.load_profile_fields(spark, data_dir)
    )


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's hit rate: how often their sentiment matched the subsequent price move."""
    return returns.compute_author_hit_rates(
        inputs.load_scored_mentions(spark, data_dir, "title"),
        inputs.bars(spark, data_dir),
    )


def approx_ticker_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per ticker, by month and overall."""
    return update_author_reach(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of post scores per ticker."""
    return sketches.estimate_score_quantiles(inputs.mentions(spark, data_dir))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers with at least 1% of a month's mentions."""
    return sketches.find_heavy_hitters(inputs.mentions(spark, data_dir))


def sentiment_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long/short strategy on each ticker's trailing-week sentiment, and return the daily results."""
    return run_sentiment_backtest(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        sentiment=SENTIMENT_WORDS.location(data_dir),
        bars=PRICE_BARS.location(data_dir),
        output=new_scratch_location(spark, "backtest"),
    )
