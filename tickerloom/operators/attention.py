"""Forum mention volume and sentiment by ticker and sector, with and without price data.

Mentions are pre-aggregated by ticker and day before window functions and price joins, so heavily
mentioned tickers do not skew those steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    unix_date,
    zeroifnull,
)

from tickerloom.functions.dates import utc_day, utc_month
from tickerloom.operators.bars import BAR_KEY, ticker_date_window
from tickerloom.operators.indicators import (
    OVERBOUGHT,
    OVERSOLD,
    Indicator,
    atr,
    get_eligible_series,
    ema,
    get_latest_rows,
    rsi,
    with_indicators,
)
from tickerloom.operators.keyed import with_preceding_max, with_sums_before
from tickerloom.operators.profile_reports import UNKNOWN_SECTOR
from tickerloom.operators.profiles import filter_fields
from tickerloom.runtime import materialize

# A ticker whose last close is older than this many days is stale.
STALE_DAYS = 7


def title_label_counts(*labels: str) -> list[Column]:
    """Return a row count aggregate for each title label, aliased to the lowercase label."""
    return [
        expr(f"count_if(title_label = '{label}') AS {label.lower()}")
        for label in labels
    ]


def daily_sentiment(scored_mentions: DataFrame) -> DataFrame:
    """Aggregate post count, distinct authors, total score and net title sentiment by ticker and day."""
    return (
        scored_mentions.groupBy("ticker", utc_day("created_utc").alias("day"))
        .agg(
            count("*").alias("posts"),
            count_distinct("author").alias("authors"),
            expr("sum(nvl(score, 0)) AS total_score"),
            *title_label_counts("Positive", "Neutral", "Negative"),
        )
        .selectExpr("*", "(positive - negative) / posts AS net_sentiment")
    )


def detect_mention_spikes(
    mentions: DataFrame, min_posts: int = 5, min_lift: int = 3, baseline_days: int = 28
) -> DataFrame:
    """Find days when a ticker has at least ``min_lift`` times its trailing average posts, ranked within each day."""
    baseline_window = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        mentions.groupBy("ticker", utc_day("created_utc").alias("day"))
        .agg(count("*").alias("posts"))
        .withColumn("prior_posts", zeroifnull(F.sum("posts").over(baseline_window)))
        .filter(
            f"posts >= {min_posts:d} AND {baseline_days:d} * posts >= {min_lift} * prior_posts"
        )
        .selectExpr(
            "*",
            f"try_divide({baseline_days:d} * posts, prior_posts) AS lift",
            "row_number() OVER (PARTITION BY day ORDER BY posts DESC, ticker) AS day_rank",
        )
    )


def daily_panel(
    scored_mentions: DataFrame, bars: DataFrame, *indicators: Indicator
) -> DataFrame:
    """Join each mentioned ticker's prices and indicators to its daily post counts. Weekend posts count on Monday."""
    daily_counts = materialize(
        scored_mentions.withColumn("day", utc_day("created_utc"))
        .groupBy(
            "ticker", expr("IF(weekday(day) < 5, day, next_day(day, 'Monday')) AS date")
        )
        .agg(count("*").alias("posts"), *title_label_counts("Positive", "Negative"))
    )
    series = get_eligible_series(
        bars.join(daily_counts.select("ticker").distinct(), "ticker", "left_semi")
    )
    return (
        with_indicators(series, *indicators)
        .join(daily_counts, list(BAR_KEY), "left")
        .fillna(0, ["posts", "positive", "negative"])
        .withColumn(
            "posts_5d", F.sum("posts").over(ticker_date_window().rowsBetween(-4, 0))
        )
    )


def screener(bars: DataFrame, mentions: DataFrame, as_of_date: Column) -> DataFrame:
    """Return each ticker's latest indicators and 30-day post count, ranked by post count."""
    post_counts = (
        mentions.filter(datediff(as_of_date, utc_day("created_utc")).between(0, 29))
        .groupBy("ticker")
        .agg(count("*").alias("posts_30d"))
    )
    indicators = with_indicators(get_eligible_series(bars), rsi(), atr(), ema(200))
    latest_metrics = materialize(
        get_latest_rows(indicators.filter("close IS NOT NULL"))
        .withColumn("stale", datediff(as_of_date, "date") > STALE_DAYS)
        .join(post_counts, "ticker", "left")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "rsi",
            f"""CASE WHEN rsi > {OVERBOUGHT} THEN 'overbought' WHEN rsi < {OVERSOLD} THEN 'oversold'
                     WHEN rsi IS NOT NULL THEN 'neutral' END AS zone""",
            "try_divide(100 * atr, close) AS atr_pct",
            "try_divide(close, ema_200) - 1 AS ema_200_gap",
            "stale",
            "nvl(posts_30d, 0) AS posts_30d",
        )
    )
    # Most tickers tie on a few small counts, so compute ranks from the histogram of counts.
    ranks = with_sums_before(
        latest_metrics.groupBy("posts_30d").count(),
        [],
        [desc("posts_30d")],
        busier=col("count"),
    )
    return latest_metrics.join(ranks, "posts_30d").selectExpr(
        *latest_metrics.columns, "busier + 1 AS buzz_rank"
    )


def with_sector_at_post_time(
    mentions: DataFrame, profile_fields: DataFrame
) -> DataFrame:
    """As-of join each mention (``ticker``, ``id``, ``created_utc``) to the latest ``sector`` fetched by post time."""
    sector_history = filter_fields(profile_fields, "stock", ["sector"]).selectExpr(
        "symbol AS ticker",
        "fetched_at AS created_utc",
        "struct(fetched_at, fetch_id, text_value) AS report",
    )
    timeline = mentions.select("ticker", "id", "created_utc").unionByName(
        sector_history, allowMissingColumns=True
    )
    # Sector rows have a null id, so they sort before posts with the same timestamp.
    return (
        with_preceding_max(
            timeline, ["ticker"], ["created_utc", "id", "report"], known=col("report")
        )
        .filter("id IS NOT NULL")
        .selectExpr(
            "ticker",
            "id",
            "created_utc",
            f"nvl(known.text_value, '{UNKNOWN_SECTOR}') AS sector",
        )
    )


def monthly_sector_attention(
    mentions: DataFrame, profile_fields: DataFrame
) -> DataFrame:
    """Count mentions, posts and tickers by month and sector, with each sector's share of monthly mentions."""
    return (
        with_sector_at_post_time(mentions, profile_fields)
        .groupBy(utc_month("created_utc").alias("month"), "sector")
        .agg(
            count("*").alias("mentions"),
            count_distinct("id").alias("posts"),
            count_distinct("ticker").alias("tickers"),
        )
        .selectExpr("*", "mentions / sum(mentions) OVER (PARTITION BY month) AS share")
    )
