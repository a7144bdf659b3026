"""Derived inputs shared across reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.bars import current_bars, fill_business_days
from tickerloom.operators.indicators import build_indicator_table
from tickerloom.operators.mentions import extract_latest_mentions
from tickerloom.operators.profiles import (
    get_current_fields,
    profile_fields,
    route_profiles,
)
from tickerloom.operators.sentiment import WordListScorer
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.store import Store
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LISTED_SYMBOLS,
    PRICE_BARS,
    SENTIMENT_WORDS,
    TICKER_PROFILES,
)

# Upsert reports treat rows fetched before this cutoff as already loaded, and the rest as the new batch.
SECOND_LOAD_START = datetime(2024, 12, 1, tzinfo=UTC)


def split_loads(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those fetched before ``cutoff`` and those fetched at or after it."""
    is_before_cutoff = col("fetched_at") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_location(spark, "store"))


def dictionary(spark: SparkSession, data_dir: str) -> SymbolDictionary:
    """Build the symbol dictionary from the listing."""
    return SymbolDictionary.from_listing(LISTED_SYMBOLS.load(spark, data_dir))


def load_word_list_scorer(spark: SparkSession, data_dir: str) -> WordListScorer:
    """Build a sentiment scorer from the word list."""
    return WordListScorer(SENTIMENT_WORDS.load(spark, data_dir))


def mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions from the latest version of each post, one row per ticker and post."""
    return extract_latest_mentions(
        FORUM_POSTS.load(spark, data_dir), dictionary(spark, data_dir)
    )


def load_scored_mentions(
    spark: SparkSession, data_dir: str, *text_cols: str
) -> DataFrame:
    """Load mentions with sentiment scores for the given text columns."""
    posts_df = FORUM_POSTS.load(spark, data_dir)
    return extract_latest_mentions(
        posts_df,
        dictionary(spark, data_dir),
        load_word_list_scorer(spark, data_dir),
        text_cols,
    )


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price bar for each ticker and date."""
    return current_bars(PRICE_BARS.load(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the price bars onto a Monday-to-Friday calendar."""
    return fill_business_days(bars(spark, data_dir))


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator table over each ticker's full price history."""
    return build_indicator_table(bars(spark, data_dir))


def load_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fields of all valid profile records."""
    return profile_fields(route_profiles(TICKER_PROFILES.load(spark, data_dir)))


def load_current_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest value of each profile field per symbol."""
    return get_current_fields(load_profile_fields(spark, data_dir))
