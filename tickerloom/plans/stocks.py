"""The stocks job: load profiles, prices and indicators for every ticker mentioned in a post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.bars import price_history
from tickerloom.operators.indicators import build_indicator_table
from tickerloom.operators.mentions import (
    extract_latest_mentions,
    get_mentioned_tickers,
    explode_cashtags,
)
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.plans.profiles import (
    load_ticker_profiles,
    merge_profiles,
    filter_profiles_by_tickers,
)
from tickerloom.runtime import run_together, materialize_as_parquet
from tickerloom.sources.store import Store
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LISTED_SYMBOLS,
    PRICE_BARS,
    TICKER_PROFILES,
)


def run_stocks_job(
    spark: SparkSession,
    mentioned: DataFrame | None = None,
    *,
    bars: str,
    profiles: str,
    store: str,
    period: str = "1y",
    posts: str | None = None,
    listing: str | None = None,
) -> DataFrame:
    """Upsert profiles and one period of indicators for the mentioned tickers, and return the indicator table.

    Tickers come from the stored posts, or from polled ``posts`` and a ``listing`` if those are given.
    If the stored posts' tickers are already available, pass them as ``mentioned`` to avoid reading the posts.
    Stored rows dated before the period are retained. A ticker with invalid or missing data doesn't block the others.
    """
    tables = Store(spark, store)
    tickers = get_tickers_to_load(tables, posts, listing, mentioned)
    run_together(
        spark,
        lambda: merge_profiles(
            filter_profiles_by_tickers(tickers, TICKER_PROFILES.read(spark, profiles)),
            tables,
        ),
        lambda: tables.indicators.upsert(
            build_indicator_table(
                price_history(PRICE_BARS.read(spark, bars), period, tickers)
            )
        ),
    )
    return tables.indicators.read()


def run_ticker_info_job(
    spark: SparkSession,
    *,
    profiles: str,
    store: str,
    posts: str | None = None,
    listing: str | None = None,
) -> DataFrame:
    """Load only the profiles of the mentioned tickers, and report per ticker what was loaded or rejected."""
    tables = Store(spark, store)
    return load_ticker_profiles(
        get_tickers_to_load(tables, posts, listing),
        TICKER_PROFILES.read(spark, profiles),
        tables,
    )


def get_tickers_to_load(
    store: Store,
    posts: str | None,
    listing: str | None,
    mentioned: DataFrame | None = None,
) -> DataFrame:
    """Materialize the distinct tickers in the stored posts, or in polled ``posts`` matched against a ``listing``."""
    if (posts is None) != (listing is None):
        raise ValueError("Give both posts and listing, or neither.")
    if posts is None:
        mentions = (
            explode_cashtags(store.read_posts()) if mentioned is None else mentioned
        )
    else:
        dictionary = SymbolDictionary.from_listing(
            LISTED_SYMBOLS.read(store.spark, listing)
        )
        mentions = extract_latest_mentions(
            FORUM_POSTS.read(store.spark, posts), dictionary
        )
    return materialize_as_parquet(get_mentioned_tickers(mentions))
