"""Daily price bars: cleaning, periods, the business-day calendar and quality checks.

Raw bars are deduplicated by ticker and date using map-side partial aggregation. After that, a ticker
has at most one row per calendar day, so per-ticker windows stay small regardless of how often it was
fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    median,
    min_by,
    trunc,
    when,
)

from tickerloom.functions.numbers import finite_or_null

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
QUALITY_FLAGS = ("incomplete", "nonpositive", "inconsistent")

# History periods supported by quote requests.
PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")
_PERIOD_BARS = {"1d": 1, "5d": 5}
_PERIOD_MONTHS = {
    "1mo": 1,
    "3mo": 3,
    "6mo": 6,
    "1y": 12,
    "2y": 24,
    "5y": 60,
    "10y": 120,
}


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def current_bars(raw_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest fetched bar per ticker and date, plus any ``extra_aggs``. Non-finite values become null."""
    latest_values = (
        max_by(finite_or_null(column), "fetched_at").alias(column)
        for column in BAR_VALUE_COLUMNS
    )
    return raw_bars.groupBy(*BAR_KEY).agg(
        *latest_values, F.max("fetched_at").alias("fetched_at"), *extra_aggs
    )


def run_date(raw_bars: DataFrame) -> Column:
    """Return the latest date across all tickers as a literal, to enable predicate pushdown."""
    return lit(raw_bars.agg(F.max("date")).first()[0]).cast("date")


def in_calendar_period(period: str, end_date: Column) -> Column:
    """Return a predicate for ``date`` being on or after the start of the calendar period ending at ``end_date``."""
    if period == "max":
        return lit(True)
    if period == "ytd":
        return col("date") >= trunc(end_date, "year")
    if period not in _PERIOD_MONTHS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return col("date") >= add_months(end_date, -_PERIOD_MONTHS[period])


def _in_period(period: str, end_date: Column) -> Column:
    if period in _PERIOD_BARS:
        return lead("date", _PERIOD_BARS[period]).over(ticker_date_window()).isNull()
    return in_calendar_period(period, end_date)


def price_history(
    raw_bars: DataFrame, period: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Return the current bars for a period ending on the latest date, optionally filtered to ``tickers``."""
    bars = current_bars(raw_bars)
    if tickers is not None:
        bars = bars.join(tickers, "ticker", "left_semi")
    return (
        bars.withColumn("_kept", _in_period(period, run_date(raw_bars)))
        .filter("_kept")
        .drop("_kept")
    )


def period_summaries(
    raw_bars: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return the bar count and the first and last date and close for each ticker and period."""
    end_date = run_date(raw_bars)
    return (
        current_bars(raw_bars)
        .withColumn(
            "periods",
            array(*(when(_in_period(period, end_date), period) for period in periods)),
        )
        .withColumn("period", explode("periods"))
        .filter("period IS NOT NULL")
        .groupBy("ticker", "period")
        .agg(
            count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            min_by("close", "date").alias("first_close"),
            max_by("close", "date").alias("last_close"),
        )
    )


def fill_business_days(bars: DataFrame) -> DataFrame:
    """Forward-fill bars to one row per weekday, from each ticker's first bar to its last.

    Each bar is repeated up to the day before the next one, so no calendar table or join is needed. Whole
    rows are carried forward: nulls within a bar are not filled from an older bar.
    """
    last_day = coalesce(date_sub(lead("date").over(ticker_date_window()), 1), "date")
    return (
        bars.select(
            "ticker",
            *BAR_VALUE_COLUMNS,
            col("date").alias("source_date"),
            last_day.alias("last_day"),
        )
        .selectExpr(
            "ticker",
            "explode(sequence(source_date, last_day)) AS date",
            *BAR_VALUE_COLUMNS,
            "source_date",
        )
        .filter("weekday(date) < 5")
    )


def detect_price_adjustments(
    raw_bars: DataFrame,
    min_bars: int = 5,
    min_change: float = 0.1,
    tolerance: float = 0.02,
) -> DataFrame:
    """Find fetches that restated at least ``min_bars`` earlier closes by a common ``ratio``, as in a stock split.

    Each close is compared with the previous fetch of the same date. The ratio is the median over closes that changed
    by at least ``min_change``, to three significant digits; ``tolerance`` around it allows for prices rounded to cents.
    Indicator rows stored before such a fetch remain on the old scale unless their period is recomputed.
    """
    previous_fetch_close = lag("close").over(
        Window.partitionBy(*BAR_KEY).orderBy("fetched_at")
    )
    return (
        raw_bars.select(*BAR_KEY, "fetched_at", finite_or_null("close").alias("close"))
        .filter("close > 0")
        .distinct()
        .withColumn("factor", previous_fetch_close / col("close"))
        .filter(f"abs(factor - 1) >= {min_change}D")
        .withColumn(
            "median", median("factor").over(Window.partitionBy("ticker", "fetched_at"))
        )
        .filter(f"abs(factor - median) <= {tolerance}D * median")
        .groupBy(
            "ticker",
            "fetched_at",
            expr("double(format_string('%.2e', median)) AS ratio"),
        )
        .agg(
            count("*").alias("bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(f"bars >= {min_bars:d}")
    )


def flag_bar_quality(raw_bars: DataFrame) -> DataFrame:
    """Return the current bars with ``raw_rows`` and ``fetches`` counts and a flag for each data quality check."""
    bars_with_counts = current_bars(
        raw_bars,
        count("*").alias("raw_rows"),
        count_distinct("fetched_at").alias("fetches"),
    )
    return bars_with_counts.selectExpr(
        "*",
        f"{' OR '.join(f'{column} IS NULL' for column in BAR_VALUE_COLUMNS)} AS incomplete",
        f"(least({', '.join(PRICE_COLUMNS)}) <= 0) IS TRUE AS nonpositive",
        "(high < greatest(open, low, close) OR low > least(open, close)) IS TRUE AS inconsistent",
    )


def faulty_bars(flagged_bars: DataFrame) -> DataFrame:
    """Return the bars that fail at least one data quality check."""
    return flagged_bars.filter(" OR ".join(QUALITY_FLAGS)).drop("raw_rows", "fetches")


def quality_report(flagged_bars: DataFrame) -> DataFrame:
    """Summarize duplicates, refetched dates, weekend bars, failed checks and the longest date gap per ticker."""
    gap_days = datediff("date", lag("date").over(ticker_date_window()))
    return (
        flagged_bars.withColumn("gap", gap_days)
        .groupBy("ticker")
        .agg(
            expr("sum(raw_rows) AS raw_rows"),
            expr("sum(raw_rows - fetches) AS repeated_rows"),
            expr("count_if(fetches > 1) AS refetched_dates"),
            expr("count(*) AS bars"),
            expr("count_if(weekday(date) >= 5) AS weekend_bars"),
            *(count_if(flag).alias(flag) for flag in QUALITY_FLAGS),
            expr("nvl(max(gap), 0) AS longest_gap_days"),
        )
    )
