"""Job that fetches prices and profiles for the mentioned tickers, as input for the stocks job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans.stocks import get_tickers_to_load
from tickerloom.runtime import run_together
from tickerloom.sources.quotes import (
    QuoteService,
    extract_price_bars,
    extract_ticker_profiles,
    fetch_quote_responses,
    build_fetch_report,
)
from tickerloom.sources.store import Store


def fetch_quotes(
    spark: SparkSession,
    *,
    history_url: str,
    profile_url: str,
    bars: str,
    profiles: str,
    store: str,
    period: str = "1y",
    connections: int = 8,
    posts: str | None = None,
    listing: str | None = None,
) -> DataFrame:
    """Append every mentioned ticker's price history and profile to the ``bars`` and ``profiles`` directories.

    Return a report per ticker. A failed request is recorded for its ticker and doesn't affect the others. A rerun
    appends newer versions of the same rows, which downstream jobs expect.
    """
    tables = Store(spark, store)
    service = QuoteService(history_url, profile_url)
    responses = fetch_quote_responses(
        get_tickers_to_load(tables, posts, listing), service, period, connections
    )
    stored_responses = tables.table("quote_answers", ["ticker"]).replace(responses)
    run_together(
        spark,
        lambda: extract_price_bars(stored_responses).write.mode("append").parquet(bars),
        lambda: extract_ticker_profiles(stored_responses)
        .write.mode("append")
        .parquet(profiles),
    )
    return build_fetch_report(stored_responses)
