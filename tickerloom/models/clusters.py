"""K-means clustering of tickers by volatility, trading volume and forum attention."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.mentions import count_mentions
from tickerloom.operators.returns import VOLATILITY, compute_daily_returns
from tickerloom.runtime import cached, materialize, run_together

FEATURES = ("volatility", "log_volume", "log_posts")
SEEDS = (1, 2, 3)
_POINTS_PER_PARTITION = 50_000


def behavior_features(
    bars: DataFrame, mentions: DataFrame, min_returns: int = 30
) -> DataFrame:
    """Compute the clustering features for each ticker with at least ``min_returns`` daily returns."""
    volatility = (
        compute_daily_returns(bars)
        .groupBy("ticker")
        .agg(expr(f"{VOLATILITY} AS volatility"), count("change").alias("returns"))
        .filter(f"returns >= {min_returns:d}")
    )
    volume = bars.groupBy("ticker").agg(
        expr("avg(volume) FILTER (WHERE volume >= 0) AS volume")
    )
    return (
        volatility.join(volume, "ticker", "left")
        .join(count_mentions(mentions), "ticker", "left")
        .selectExpr(
            "ticker",
            "volatility",
            "log10(1 + nvl(volume, 0)) AS log_volume",
            "log10(1 + nvl(posts, 0)) AS log_posts",
        )
    )


def cluster_tickers(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each ticker's k-means ``cluster`` on standardized features, numbered by ascending centroid volatility.

    The cluster count is reduced only if there are too few distinct points. Results are deterministic.
    """
    features = materialize(features)
    num_tickers, points = _standardize_features(features)
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return features.withColumn("cluster", lit(0))

    # Random initialization depends on partitioning and row order, so derive both from the data alone.
    vectors = (
        points.repartition(math.ceil(num_tickers / _POINTS_PER_PARTITION), "ticker")
        .sortWithinPartitions("ticker")
        .withColumn("features", array_to_vector(col("point")))
    )
    with cached(vectors):
        estimators = [
            KMeans(k=num_clusters, seed=seed, initSteps=5, maxIter=1_000, tol=1e-9)
            for seed in SEEDS
        ]
        model = min(
            run_together(
                features.sparkSession,
                *(partial(estimator.fit, vectors) for estimator in estimators),
            ),
            key=_model_sort_key,
        )
    centers = [tuple(center) for center in model.clusterCenters()]
    cluster_ids = lit([sorted(centers).index(center) for center in centers])
    return model.transform(vectors).select(
        *features.columns, get(cluster_ids, "prediction").alias("cluster")
    )


def _standardize_features(features: DataFrame) -> tuple[int, DataFrame]:
    """Return the row count and the rows with z-scores in ``point``. Constant features and non-finite values map to 0."""
    values = [finite_or_null(name) for name in FEATURES]
    stat_exprs = (
        struct(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
        for value in values
    )
    num_tickers, *stats = features.select(count("*"), *stat_exprs).first()
    z_scores = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(values, stats)
    ]
    return num_tickers, features.withColumn("point", array(*map(zeroifnull, z_scores)))


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    return -sum(size > 0 for size in model.summary.clusterSizes), round(
        model.summary.trainingCost, 6
    )
