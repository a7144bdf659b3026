"""Build and analyze the ticker co-mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, monotonically_increasing_id

from tickerloom.operators.graph import connected_components, solve_symmetric
from tickerloom.operators.keyed import top_n_per_key
from tickerloom.runtime import (
    broadcast_if_small,
    cached,
    materialize,
    get_shuffle_partitions,
)

# Baskets are split into blocks of this many tickers, so each row generates at most BLOCK_SIZE ** 2 pairs.
BLOCK_SIZE = 64
# Baskets with more tickers than this are pruned before pair generation.
LARGE_BASKET_THRESHOLD = 256


def build_baskets(mentions: DataFrame) -> DataFrame:
    """Materialize each distinct sorted set of ``tickers`` with its ``posts`` count and a ``basket`` id.

    A watch list becomes a single row downstream, however often it is reposted.
    """
    return materialize(
        mentions.groupBy("id")
        .agg(expr("sort_array(collect_list(ticker)) AS tickers"))
        .groupBy("tickers")
        .agg(count("*").alias("posts"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _count_posts_per_ticker(baskets: DataFrame) -> DataFrame:
    return (
        baskets.selectExpr("explode(tickers) AS ticker", "posts")
        .groupBy("ticker")
        .agg(F.sum("posts").alias("posts"))
    )


def _count_pairs(baskets: DataFrame, block_size: int) -> DataFrame:
    """Count the posts that mention each ticker pair.

    Each basket is split into tiles of two blocks, and the tiles are distributed across all tasks so that a long
    watch list doesn't cause a straggler. Each task partially aggregates its pair counts before the shuffle.
    """

    def slice_block(index: str) -> str:
        return f"slice(tickers, {index} * {block_size} + 1, {block_size})"

    last_block_index = f"int((size(tickers) - 1) DIV {block_size})"
    tiles = (
        baskets.filter("size(tickers) > 1")
        .selectExpr("*", f"explode(sequence(0, {last_block_index})) AS i")
        .selectExpr("*", f"explode(sequence(i, {last_block_index})) AS j")
        .selectExpr(
            "posts", f"{slice_block('i')} AS firsts", f"{slice_block('j')} AS seconds"
        )
        # Set the partition count explicitly: AQE would size partitions by the small tiles, not the exploded pairs.
        .repartition(get_shuffle_partitions(baskets.sparkSession), "firsts", "seconds")
    )
    return (
        tiles.selectExpr("posts", "seconds", "explode(firsts) AS ticker_a")
        .selectExpr("posts", "ticker_a", "explode(seconds) AS ticker_b")
        .filter("ticker_a < ticker_b")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("posts").alias("together"))
    )


def _count_candidate_pairs(
    baskets: DataFrame, min_support: int, block_size: int, prune_threshold: int
) -> DataFrame:
    """Return exact counts for all pairs that can reach ``min_support``, pruning large baskets first.

    Uses prefix filtering: each ticker is pruned from its largest baskets, as long as they total fewer than
    ``min_support`` posts. Every frequent pair still co-occurs in another basket, so the pruned counts
    only need to be added back for the remaining candidate pairs.
    """
    is_prunable = f"size(tickers) > {prune_threshold:d} AND posts < {min_support:d}"
    prunable_members = baskets.filter(is_prunable).selectExpr(
        "basket", "posts", "size(tickers) AS width", "explode(tickers) AS ticker"
    )
    if prunable_members.isEmpty():
        return _count_pairs(baskets, block_size)

    excluded_members = (
        top_n_per_key(
            prunable_members, ["ticker"], [desc("width"), "basket"], min_support - 1
        )
        .selectExpr(
            "*", "sum(posts) OVER (PARTITION BY ticker ORDER BY rank) AS so_far"
        )
        .filter(f"so_far < {min_support:d}")
    )
    pruned_baskets = (
        prunable_members.join(excluded_members, ["basket", "ticker"], "left_anti")
        .groupBy("basket", "posts")
        .agg(expr("sort_array(collect_list(ticker)) AS tickers"))
    )
    candidate_pairs = materialize(
        _count_pairs(
            baskets.filter(f"NOT ({is_prunable})").unionByName(pruned_baskets),
            block_size,
        )
    )
    excluded_counts = (
        candidate_pairs.selectExpr(
            "*", "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker, partner)"
        )
        .join(excluded_members, "ticker")
        .join(
            prunable_members.selectExpr("basket", "ticker AS partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .dropDuplicates(["ticker_a", "ticker_b", "basket"])
        .select("ticker_a", "ticker_b", "posts")
    )
    return (
        candidate_pairs.union(excluded_counts)
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("together").alias("together"))
    )


def compute_co_mentions(
    baskets: DataFrame,
    min_support: int = 3,
    block_size: int = BLOCK_SIZE,
    prune_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the ticker pairs that co-occur in at least ``min_support`` posts, with their Jaccard index and lift."""
    post_counts = _count_posts_per_ticker(baskets)
    return (
        _count_candidate_pairs(baskets, min_support, block_size, prune_threshold)
        .filter(f"together >= {min_support:d}")
        .join(post_counts.toDF("ticker_a", "posts_a"), "ticker_a")
        .join(post_counts.toDF("ticker_b", "posts_b"), "ticker_b")
        .withColumn("all_posts", baskets.select(F.sum("posts")).scalar())
        .selectExpr(
            "ticker_a",
            "ticker_b",
            "together",
            "posts_a",
            "posts_b",
            "together / (posts_a + posts_b - together) AS jaccard",
            "double(together) * all_posts / (double(posts_a) * posts_b) AS lift",
        )
    )


def detect_communities(
    baskets: DataFrame, min_support: int = 3, inverse_min_jaccard: int = 20
) -> DataFrame:
    """Group tickers into the connected components of the co-mention graph.

    An edge requires at least ``min_support`` shared posts and a Jaccard index of at least ``1 / inverse_min_jaccard``.
    """
    edges = materialize(
        compute_co_mentions(baskets, min_support)
        .filter(f"{inverse_min_jaccard:d} * together >= posts_a + posts_b - together")
        .select("ticker_a", "ticker_b")
    )
    degrees = (
        edges.selectExpr("explode(array(ticker_a, ticker_b)) AS ticker")
        .groupBy("ticker")
        .count()
    )
    components = connected_components(edges).toDF("ticker", "community")
    community_sizes = components.groupBy("community").agg(count("*").alias("members"))
    return (
        _count_posts_per_ticker(baskets)
        .join(
            components.join(community_sizes, "community").join(degrees, "ticker"),
            "ticker",
            "left",
        )
        .selectExpr(
            "ticker",
            "nvl(community, ticker) AS community",
            "nvl(members, 1) AS members",
            "nvl(count, 0) AS links",
        )
    )


def centrality(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank weighted by co-mentions, within a relative error of ``tolerance`` for every ticker.

    No pairs are generated: a basket's contribution to a ticker is the basket total minus the ticker's own
    value, so each iteration is linear in the number of mentions. With ``flow`` = rank / strength, the PageRank
    system is symmetric, and the conjugate gradient method converges in far fewer steps than power iteration.
    """
    members = baskets.selectExpr(
        "basket", "posts", "size(tickers) - 1 AS others", "explode(tickers) AS node"
    )
    strengths = materialize(
        members.groupBy("node").agg(expr("sum(posts * others) AS strength"))
    )
    num_tickers, num_isolated = strengths.selectExpr(
        "count(*)", "count_if(strength = 0)"
    ).first()
    # Dangling nodes distribute their rank uniformly, so every ticker has the same base rank: that of an isolated node.
    base_rank = (
        (1 - damping) / (num_tickers - damping * num_isolated) if num_tickers else 0.0
    )

    contribution = f"{-damping}D * posts * (sum(value) OVER (PARTITION BY basket) - value) AS value"
    # Cache the members partitioned and sorted by basket, so iterations with broadcast flows don't shuffle them.
    with cached(
        members.filter("others > 0")
        .repartition("basket")
        .sortWithinPartitions("basket")
    ) as linked_members:
        linked_members.count()
        flows = solve_symmetric(
            strengths.filter("strength > 0").selectExpr("node", "strength AS diagonal"),
            lambda flows: linked_members.join(
                broadcast_if_small(flows, num_tickers), "node"
            ).selectExpr("node", contribution),
            tolerance,
        )
    return strengths.join(flows, "node", "left").select(
        col("node").alias("ticker"),
        "strength",
        (expr("nvl(strength * value, 1)") * base_rank).alias("centrality"),
    )
