"""Return and risk metrics, and their relation to forum sentiment. Only bars with a positive close are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    expr,
    greatest,
    lag,
    lead,
    least,
    year,
)

from tickerloom.functions.dates import utc_day
from tickerloom.functions.numbers import correlation
from tickerloom.operators.bars import ticker_date_window
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import materialize

# Aggregate expression: the standard deviation of daily returns, annualized over 252 trading days.
VOLATILITY = "stddev_samp(change) * sqrt(252)"
# A bar more than this many days from a post is considered unrelated to it.
MAX_DAYS_APART = 7


def _select_valid_closes(bars: DataFrame) -> DataFrame:
    return bars.filter("close > 0").select("ticker", "date", "close")


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return each close with its relative ``change`` from the ticker's previous close (null for the first)."""
    return _select_valid_closes(bars).withColumn(
        "change", col("close") / lag("close").over(ticker_date_window()) - 1
    )


def compute_risk_metrics(bars: DataFrame) -> DataFrame:
    """Compute each ticker's total return, annualized volatility, max drawdown and beta to the equal-weighted market."""
    returns = compute_daily_returns(bars)
    market_returns = returns.groupBy("date").agg(avg("change").alias("market"))
    return (
        returns.withColumn(
            "drawdown", 1 - col("close") / F.max("close").over(ticker_date_window())
        )
        .join(market_returns, "date", "left")
        .selectExpr("*", "IF(change IS NULL, NULL, market) AS paired")
        .groupBy("ticker")
        .agg(
            expr("count(change) AS returns"),
            expr("max_by(close, date) / min_by(close, date) - 1 AS total_return"),
            expr(f"{VOLATILITY} AS volatility"),
            expr("max(drawdown) AS max_drawdown"),
            expr(
                "IF(min(paired) < max(paired), try_divide(covar_pop(change, paired), var_pop(paired)), NULL) AS beta"
            ),
        )
    )


def with_forward_returns(
    mentions: DataFrame, bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Add the last close before each post's date, and the forward return from it over each horizon (in bars).

    Each bar is exploded to the few days for which it is the entry bar, which turns the as-of lookup into an
    equi-join. Skewed (ticker, day) keys are salted by post ``id``.
    """
    forward_returns = [
        (lead("close", horizon).over(ticker_date_window()) / col("close") - 1).alias(
            f"return_{horizon}"
        )
        for horizon in horizons
    ]
    last_day = least(
        lead("date").over(ticker_date_window()), date_add("date", MAX_DAYS_APART)
    )
    entry_bars = (
        _select_valid_closes(bars)
        .select(
            "ticker",
            expr("date AS entry_date"),
            expr("close AS entry_close"),
            *forward_returns,
            last_day.alias("_last"),
        )
        .selectExpr(
            "* EXCEPT (_last)",
            "explode(sequence(date_add(entry_date, 1), _last)) AS _day",
        )
    )
    dated_mentions = materialize(mentions.withColumn("_day", utc_day("created_utc")))
    return salted_join(
        dated_mentions, entry_bars, ["ticker", "_day"], ["id"], "left"
    ).drop("_day")


def compute_author_hit_rates(
    scored_mentions: DataFrame, bars: DataFrame, horizon: int = 5, min_calls: int = 5
) -> DataFrame:
    """Compute how often each author's title sentiment matched the price direction over the next ``horizon`` bars."""
    direction = "CASE title_label WHEN 'Positive' THEN 1 WHEN 'Negative' THEN -1 END"
    calls = scored_mentions.filter("author IS NOT NULL").select(
        "author", "ticker", "id", "created_utc", "title_label"
    )
    return (
        with_forward_returns(calls, bars, [horizon])
        .selectExpr("author", "ticker", f"{direction} * return_{horizon} AS gain")
        .groupBy("author", "ticker")
        .agg(
            count("gain").alias("calls"),
            expr("count_if(gain > 0) AS hits"),
            F.sum("gain").alias("gain"),
        )
        .groupBy("author")
        .agg(
            expr("sum(calls) AS calls"),
            expr("count(gain) AS tickers"),
            expr("sum(hits) AS hits"),
            expr("try_divide(sum(hits), sum(calls)) AS hit_rate"),
            expr("try_divide(sum(gain), sum(calls)) AS mean_gain"),
        )
        .filter(f"calls >= {min_calls:d}")
    )


def correlate_sentiment_with_returns(
    daily_sentiment: DataFrame, bars: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate daily sentiment with the next bar's return, and post count with its absolute return, per ticker."""
    first_day = greatest(
        lag("date").over(ticker_date_window()), date_sub("date", MAX_DAYS_APART)
    )
    next_returns = (
        compute_daily_returns(bars)
        .withColumn("first_day", first_day)
        .filter("change IS NOT NULL")
        .selectExpr(
            "ticker", "change", "explode(sequence(first_day, date_sub(date, 1))) AS day"
        )
    )
    return (
        daily_sentiment.join(next_returns, ["ticker", "day"])
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            correlation("net_sentiment", "change").alias("sentiment_corr"),
            correlation("posts", "abs(change)").alias("attention_corr"),
        )
        .filter(f"days >= {min_days:d}")
    )


def correlate_pair_returns(
    pairs: DataFrame, bars: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the correlation of daily returns for each given ticker pair over their common dates.

    Returns are packed into one array per ticker and year, indexed by day of year, so the joins shuffle
    one row per pair and year instead of one per pair and day. Tickers that appear in many pairs are salted.
    """
    gap_days = (
        least(
            datediff("date", lag("date").over(ticker_date_window())), dayofyear("date")
        )
        - 1
    )
    returns_by_year = (
        compute_daily_returns(bars)
        .withColumn("skipped", gap_days)
        .withColumn(
            "days", expr("array_append(array_repeat(double(NULL), skipped), change)")
        )
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(date, days))).days) AS changes"
            )
        )
    )
    pairs = materialize(pairs)
    returns_by_year = materialize(returns_by_year)
    with_returns_a = salted_join(
        pairs, returns_by_year.toDF("ticker_a", "year", "a"), ["ticker_a"], ["ticker_b"]
    )
    return (
        salted_join(
            with_returns_a,
            returns_by_year.toDF("ticker_b", "year", "b"),
            ["ticker_b", "year"],
            ["ticker_a"],
        )
        .selectExpr(
            "ticker_a", "ticker_b", "together", "b", "posexplode(a) AS (day, change_a)"
        )
        .withColumn("change_b", expr("get(b, day)"))
        .filter("change_a IS NOT NULL AND change_b IS NOT NULL")
        .groupBy("ticker_a", "ticker_b", "together")
        .agg(
            count("*").alias("days"),
            correlation("change_a", "change_b").alias("correlation"),
        )
        .filter(f"days >= {min_days:d}")
    )
