"""Job that maintains monthly sketches of the distinct authors mentioning each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.mentions import extract_latest_mentions
from tickerloom.operators.sketches import author_reach, build_monthly_author_sketches
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS

SKETCH_SCHEMA = "ticker string, month date, posts bigint, sketch binary"


def update_author_reach(
    spark: SparkSession, *, posts: str, listing: str, store: str
) -> DataFrame:
    """Upsert an author sketch per ticker and month, and return distinct author estimates from all stored sketches.

    ``posts`` should contain complete months. Months missing from the input keep their stored sketches.
    """
    dictionary = SymbolDictionary.from_listing(LISTED_SYMBOLS.read(spark, listing))
    sketches = Store(spark, store).table(
        "author_sketches", ["ticker", "month"], SKETCH_SCHEMA
    )
    sketches.upsert(
        build_monthly_author_sketches(
            extract_latest_mentions(FORUM_POSTS.read(spark, posts), dictionary)
        )
    )
    return author_reach(sketches.read())
