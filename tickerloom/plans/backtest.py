"""Backtest forum sentiment as a trading signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.backtests import daily_results, sentiment_positions
from tickerloom.operators.bars import BAR_KEY, current_bars
from tickerloom.operators.mentions import extract_first_fetch_mentions
from tickerloom.operators.sentiment import Scorer
from tickerloom.plans.posts import PostEnricher
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, PRICE_BARS


def run_sentiment_backtest(
    spark: SparkSession,
    *,
    posts: str,
    listing: str,
    sentiment: str | Scorer,
    bars: str,
    output: str,
    look_back_days: int = 7,
) -> DataFrame:
    """Go long on tickers with positive sentiment, short those with negative sentiment, and return the daily results.

    Each post is used as first fetched, from that day on, to avoid look-ahead bias from edits or late deliveries.
    Overwrites the ``positions`` and ``daily_results`` tables under ``output``.
    """
    output_store = Store(spark, output)
    enricher = PostEnricher.load(spark, listing, sentiment)
    mentions = extract_first_fetch_mentions(
        FORUM_POSTS.read(spark, posts), enricher.dictionary, enricher.scorer
    )
    positions = sentiment_positions(
        mentions, current_bars(PRICE_BARS.read(spark, bars)), look_back_days
    )
    stored_positions = output_store.table("positions", BAR_KEY).replace(positions)
    return output_store.table("daily_results", ["date"]).replace(
        daily_results(stored_positions)
    )
