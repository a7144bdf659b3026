"""Jobs that load the exchange listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sort_array

from tickerloom.operators.mentions import with_cashtags
from tickerloom.operators.symbols import (
    SymbolDictionary,
    filter_listed_on,
    find_rows_without_symbol,
    build_symbol_table,
)
from tickerloom.runtime import materialize, run_together
from tickerloom.sources.listing import read_listing_csv
from tickerloom.sources.store import Store


def load_listing(
    spark: SparkSession, *, csv: str, store: str, as_of: date | None = None
) -> DataFrame:
    """Overwrite the symbol table from the listing CSV files and return it. Rows without a symbol are quarantined.

    With ``as_of``, only symbols listed on that date are loaded.
    """
    tables = Store(spark, store)
    listing = read_listing_csv(spark, csv)
    symbols, _ = run_together(
        spark,
        lambda: tables.symbols.replace(
            build_symbol_table(filter_listed_on(listing, as_of) if as_of else listing)
        ),
        lambda: tables.table("rejected_listings", listing.columns).replace(
            find_rows_without_symbol(listing)
        ),
    )
    return symbols


def refresh_listing(
    spark: SparkSession, *, csv: str, store: str, as_of: date | None = None
) -> DataFrame:
    """Load a new listing, retag the stored posts, and return each post's current, added and removed cashtags.

    Only posts whose cashtags change are written, in a single upsert, so a failed refresh is safe to retry.
    """
    posts_table = Store(spark, store).posts
    dictionary = SymbolDictionary.from_listing(
        load_listing(spark, csv=csv, store=store, as_of=as_of)
    )
    existing_posts = posts_table.read().withColumnRenamed("cashtags", "before")
    changes = materialize(
        with_cashtags(existing_posts, dictionary, keep=["id", "before"])
        .withColumn("cashtags", sort_array("cashtags"))
        .selectExpr(
            "id",
            "cashtags",
            "array_except(cashtags, before) AS added",
            "array_except(before, cashtags) AS removed",
        )
    )
    posts_table.upsert(
        existing_posts.join(changes.filter("size(added) + size(removed) > 0"), "id")
    )
    return changes
