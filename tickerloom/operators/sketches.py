"""Approximate aggregations using fixed-size sketches that are built map-side and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from tickerloom.functions.dates import utc_month

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Keeps the count error below 0.1% of the month's mentions.
MAX_TRACKED_TICKERS = 4_096


def build_monthly_author_sketches(mentions: DataFrame) -> DataFrame:
    """Count posts with a non-null author and build a HyperLogLog sketch of the authors, per ticker and month."""
    return (
        mentions.filter("author IS NOT NULL").groupBy(
            "ticker", utc_month("created_utc").alias("month")
        )
        # Hash the author first because the sketch ignores empty strings.
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg(xxhash64("author"), REACH_PRECISION).alias("sketch"),
        )
    )


def author_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each ticker's distinct authors per month and over ``all`` months, using only the sketches."""
    monthly = sketches.selectExpr(
        "ticker",
        "left(string(month), 7) AS period",
        "posts",
        "hll_sketch_estimate(sketch) AS authors",
    )
    overall = sketches.groupBy("ticker").agg(
        lit("all").alias("period"),
        F.sum("posts").alias("posts"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS authors"),
    )
    return monthly.unionByName(overall)


def estimate_score_quantiles(mentions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of post scores per ticker."""
    return (
        mentions.filter("score IS NOT NULL")
        .groupBy("ticker")
        .agg(
            count("*").alias("posts"),
            percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
        )
        .selectExpr("ticker", "posts", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def find_heavy_hitters(mentions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every ticker with at least ``min_share`` of a month's mentions, using a frequent-items sketch.

    The threshold is 75% of ``min_share`` to allow for sketch error in either direction.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    return (
        mentions.groupBy(utc_month("created_utc").alias("month"))
        .agg(
            count("*").alias("month_mentions"),
            expr(
                f"approx_top_k(ticker, {top_k}, {max(MAX_TRACKED_TICKERS, 20 * top_k)}) AS top"
            ),
        )
        .selectExpr("month", "inline(top) AS (ticker, mentions)", "month_mentions")
        .filter(f"mentions >= {threshold} * month_mentions")
    )
