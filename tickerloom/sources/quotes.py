"""Fetch price history and profiles from a quote service in parallel on the executors."""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickerloom.operators.bars import BAR_VALUE_COLUMNS, PERIODS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Requests are I/O-bound, so each task runs several concurrently.
REQUESTS_PER_TASK = 8

_ANSWER_COLUMNS = ("ticker", "history", "history_error", "info", "profile_error")
_HISTORY_SCHEMA = f"array<struct<date: date, {', '.join(f'{column}: double' for column in BAR_VALUE_COLUMNS)}>>"


@dataclass(frozen=True)
class QuoteService:
    """Quote service client, configured with URL templates that take ``{ticker}`` and ``{period}`` placeholders.

    ``history_url`` returns a JSON array of objects with date, open, high, low, close and volume;
    ``profile_url`` returns a single JSON object of profile fields.
    """

    history_url: str
    profile_url: str
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0

    def ask(self, ticker: str, period: str) -> tuple[str | None, ...]:
        """Fetch ``(history, history_error, profile, profile_error)``. One value in each body/error pair is ``None``."""
        url_params = {"ticker": quote(ticker, safe=""), "period": period}
        return *self._get(self.history_url.format(**url_params)), *self._get(
            self.profile_url.format(**url_params)
        )

    def _get(self, url: str) -> tuple[str | None, str | None]:
        attempt = 1
        while True:
            try:
                with urlopen(url, timeout=self.timeout_seconds) as response:
                    return response.read().decode(), None
            except (OSError, HTTPException, UnicodeDecodeError) as error:
                error_message, is_retryable = _classify_error(error)
                if not is_retryable or attempt >= self.attempts:
                    return None, error_message
            time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            attempt += 1


def _classify_error(error: Exception) -> tuple[str, bool]:
    """Return ``(message, is_retryable)``. The message omits the URL, which may contain an API key."""
    if isinstance(error, HTTPError):
        return (
            "not found" if error.code == 404 else f"HTTP {error.code}"
        ), error.code == 429 or error.code >= 500
    if isinstance(error, UnicodeDecodeError):
        return "unreadable answer", False
    if isinstance(getattr(error, "reason", None), FileNotFoundError):
        return "not found", False
    return type(error).__name__, True


def fetch_quote_responses(
    tickers: DataFrame, service: QuoteService, period: str, max_connections: int
) -> DataFrame:
    """Fetch raw responses or errors, one row per ticker, with at most ``max_connections`` concurrent requests.

    Every action on the result repeats the requests, so write it once and read it back.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")

    num_tasks = math.ceil(max_connections / REQUESTS_PER_TASK)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_connections // num_tasks) as pool:
            for batch in batches:
                responses = pool.map(
                    lambda ticker: (ticker, *service.ask(ticker, period)),
                    batch["ticker"],
                )
                yield pd.DataFrame(responses, columns=_ANSWER_COLUMNS)

    schema = ", ".join(f"{column} string" for column in _ANSWER_COLUMNS)
    responses_df = (
        tickers.select("ticker")
        .repartition(num_tasks, "ticker")
        .mapInPandas(fetch_partition, schema)
    )
    return responses_df.selectExpr("*", "current_timestamp() AS fetched_at")


def _with_parsed_bars(responses_df: DataFrame) -> DataFrame:
    history_expr = f"from_json(history, '{_HISTORY_SCHEMA}')"
    return responses_df.selectExpr(
        "*", f"filter({history_expr}, bar -> bar.date IS NOT NULL) AS bars"
    )


def extract_price_bars(responses_df: DataFrame) -> DataFrame:
    """Explode history responses into ``price_bars`` rows."""
    return _with_parsed_bars(responses_df).selectExpr(
        "ticker", "inline(bars)", "fetched_at"
    )


def extract_ticker_profiles(responses_df: DataFrame) -> DataFrame:
    """Convert profile responses to ``ticker_profiles`` rows. Failed requests have a null ``info``."""
    return responses_df.selectExpr(
        "xxhash64(ticker, fetched_at) AS fetch_id",
        "ticker AS symbol",
        "fetched_at",
        "info",
    )


def build_fetch_report(responses_df: DataFrame) -> DataFrame:
    """Summarize each ticker's bar count, date range, profile availability and fetch errors."""
    return _with_parsed_bars(responses_df).selectExpr(
        "ticker",
        "nvl(array_size(bars), 0) AS bar_count",
        "array_min(bars.date) AS first_date",
        "array_max(bars.date) AS last_date",
        "nvl(history_error, IF(array_size(bars) > 0, NULL, 'no bars in the answer')) AS history_error",
        "info IS NOT NULL AS has_profile",
        "profile_error",
    )
