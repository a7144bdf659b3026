"""Reports from trained models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.clusters import behavior_features, cluster_tickers
from tickerloom.models.forecasts import train_direction_model, train_range_model
from tickerloom.models.sentiment import SentimentModel, train_sentiment_model
from tickerloom.plans.posts import score_posts
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LABELED_SENTENCES,
    LISTED_SYMBOLS,
    PRICE_BARS,
    SENTIMENT_WORDS,
)

# Train/test cutoff: forecast models train on data available before this date and are tested from it onward.
TEST_FROM = date(2024, 10, 1)


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model and return its predictions for the held-out sentences."""
    sentences_path = LABELED_SENTENCES.location(data_dir)
    return train_sentiment_model(
        spark, sentences=sentences_path, output=new_scratch_location(spark, "sentiment")
    )


def sentiment_model_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sentiment model, score all posts and return the stored scores by post id."""
    model_path = new_scratch_location(spark, "sentiment")
    store_path = new_scratch_location(spark, "store")
    SentimentModel.fit(LABELED_SENTENCES.load(spark, data_dir)).save(model_path)
    return score_posts(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        sentiment=SentimentModel.load(model_path),
        store=store_path,
    )


def ticker_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by volatility, volume and mention count."""
    return cluster_tickers(
        behavior_features(
            inputs.bars(spark, data_dir), inputs.mentions(spark, data_dir)
        )
    )


def next_day_range_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return each ticker's predicted and actual price range for the next trading day."""
    bars_path = PRICE_BARS.location(data_dir)
    return train_range_model(
        spark,
        bars=bars_path,
        test_from=test_from,
        output=new_scratch_location(spark, "range"),
    )


def next_day_direction_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Return each mentioned ticker's probability of closing higher the next trading day, and the actual outcome."""
    return train_direction_model(
        spark,
        posts=FORUM_POSTS.location(data_dir),
        listing=LISTED_SYMBOLS.location(data_dir),
        sentiment=SENTIMENT_WORDS.location(data_dir),
        bars=PRICE_BARS.location(data_dir),
        test_from=test_from,
        output=new_scratch_location(spark, "direction"),
    )
