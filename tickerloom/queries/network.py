"""Reports on the ticker co-mention network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.network import (
    build_baskets,
    centrality,
    compute_co_mentions,
    detect_communities,
)
from tickerloom.operators.returns import correlate_pair_returns
from tickerloom.queries import inputs


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticker pairs co-mentioned in at least three posts."""
    return compute_co_mentions(build_baskets(inputs.mentions(spark, data_dir)))


def comention_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for co-mentioned ticker pairs."""
    return correlate_pair_returns(
        ticker_co_mentions(spark, data_dir), inputs.bars(spark, data_dir)
    )


def ticker_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticker communities as connected components over strong co-mention edges."""
    return detect_communities(build_baskets(inputs.mentions(spark, data_dir)))


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention network."""
    return centrality(build_baskets(inputs.mentions(spark, data_dir)))
