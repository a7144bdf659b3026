"""Publish the dashboard views and query them by ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.dashboard import (
    cards,
    chart_series,
    page_index,
    page_items,
    preferred_fact_table,
    summaries,
    ticker_list,
)
from tickerloom.operators.mentions import explode_cashtags
from tickerloom.runtime import run_together
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FACT_LABELS

# Key columns per view. A ticker's rows are clustered in a few files sorted by key, so a lookup reads few row groups.
VIEW_KEYS = {
    "tickers": ("ticker",),
    "cards": ("ticker", "id"),
    "summaries": ("ticker",),
    "facts": ("ticker", "ordinal", "field"),
    "charts": ("ticker", "date"),
}
HOLIDAYS = ("12-25", "01-01")


def publish_dashboard(
    spark: SparkSession,
    *,
    store: str,
    labels: str,
    output: str,
    hidden_dates: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the views for all mentioned tickers from the store's tables, and return the page index.

    Charts exclude ``hidden_dates``, given as yyyy-MM-dd, or as MM-dd for dates that recur every year.
    """
    source_store = Store(spark, store)
    output_store = Store(spark, output)
    # Rebalancing splits a skewed ticker across files. Unlike range partitioning, it needs no extra sampling pass.
    mentions = explode_cashtags(source_store.read_posts()).hint("rebalance", "ticker")
    post_cards = _publish_view(output_store, "cards", cards(mentions))
    # There is one card per mention, and the ticker list is already range-partitioned.
    tickers = _publish_view(output_store, "tickers", ticker_list(post_cards))
    fields = source_store.profile_fields.read(
        only=tickers.selectExpr("ticker AS symbol")
    )
    # A ticker has at most one row per day, so its whole series fits in one file.
    indicators = source_store.indicators.read(
        only=tickers.select("ticker")
    ).repartition("ticker")
    series = indicators.withColumn("exact_close", col("close"))
    fact_labels = FACT_LABELS.read(spark, labels)
    descriptions, facts, charts = run_together(
        spark,
        # Parquet does not dictionary-encode unique values, so lookups need range partitioning to skip these files.
        lambda: _publish_view(
            output_store, "summaries", summaries(fields).repartitionByRange("symbol")
        ),
        lambda: _publish_view(
            output_store,
            "facts",
            preferred_fact_table(fields, fact_labels).hint("rebalance", "symbol"),
        ),
        lambda: _publish_view(
            output_store, "charts", chart_series(series, hidden_dates)
        ),
    )
    return page_index(tickers, descriptions, facts, charts)


def _publish_view(output_store: Store, view: str, df: DataFrame) -> DataFrame:
    """Overwrite a view, writing each partition of ``df`` as one file sorted by key."""
    return output_store.table(view, VIEW_KEYS[view]).replace(
        df.withColumnRenamed("symbol", "ticker")
    )


def look_up(spark: SparkSession, *, output: str, view: str, ticker: str) -> DataFrame:
    """Return a ticker's rows from a published view (tickers, cards, summaries, facts or charts), in display order."""
    if view not in VIEW_KEYS:
        raise ValueError(f"view must be one of {tuple(VIEW_KEYS)}, not {view!r}")
    return _read_ticker_rows(Store(spark, output), view, ticker).orderBy(
        *VIEW_KEYS[view]
    )


def serve_page(spark: SparkSession, *, output: str, ticker: str) -> DataFrame:
    """Return a ticker's full page from the published views: its summary, facts, post cards and chart."""
    view_store = Store(spark, output)
    return page_items(
        *(
            _read_ticker_rows(view_store, view, ticker)
            for view in ("summaries", "facts", "cards", "charts")
        )
    )


def _read_ticker_rows(view_store: Store, view: str, ticker: str) -> DataFrame:
    return (
        view_store.table(view, VIEW_KEYS[view]).read().filter(col("ticker") == ticker)
    )
