"""Iterative graph algorithms built on joins and aggregations. Each iteration is checkpointed to shared storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerloom.operators.skew import salted_join
from tickerloom.runtime import materialize

# Iteration limit, well above what convergence needs. Reaching it raises instead of returning a partial result.
MAX_STEPS = 500

# These give both the conjugate gradient step size and the next residual norm, so one pass per iteration
# is enough. Observation is avoided because in Spark 4.1 it breaks ML models in the same session.
_STEP_AGGREGATES = (
    "max(abs(residual)) AS worst",
    "sum(residual * residual / diagonal) AS size",
    "sum(direction * value) AS curvature",
    "sum(residual * value / diagonal) AS overlap",
    "sum(value * value / diagonal) AS spread",
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected, two-column edge list with the minimum node of its ``component``.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The iteration count is logarithmic in the longest path, and a high-degree node's neighbors are never collected.
    """
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS lower")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    for _ in range(MAX_STEPS):
        if _is_star_forest(oriented_edges):
            return oriented_edges.union(
                oriented_edges.select("lower", "lower").distinct()
            ).toDF("node", "component")
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    raise RuntimeError(f"Components did not settle in {MAX_STEPS} steps.")


def _least_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbor of its lower endpoint."""
    min_neighbors = _least_neighbors(edges).withColumnRenamed("node", "lower")
    return salted_join(edges, min_neighbors, ["lower"], ["node"], "left").selectExpr(
        "node", "nvl(least, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum among them."""
    return (
        salted_join(edges, _least_neighbors(edges), ["node"], ["lower"])
        .selectExpr("IF(lower = least, node, lower) AS node", "least AS lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only higher neighbors or exactly one neighbor."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_higher)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_higher) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def solve_symmetric(
    nodes: DataFrame,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``A x = 1`` for a symmetric, positive definite A by preconditioned conjugate gradients.

    ``nodes`` contains each ``node`` and its ``diagonal`` entry. ``multiply_off_diagonal`` multiplies the rest of A
    by a vector of (``node``, ``value``) rows, and may return several rows per node, which are summed. The
    result has the same two columns, and its maximum absolute residual is at most ``tolerance``.
    """
    if nodes.isEmpty():
        return nodes.selectExpr("node", "0D AS value")
    state = nodes.selectExpr(
        "node",
        "double(diagonal) AS diagonal",
        "0D AS x",
        "1D AS residual",
        "1 / diagonal AS direction",
    )
    for _ in range(MAX_STEPS):
        diagonal_terms = state.selectExpr("*", "diagonal * direction AS value")
        off_diagonal_terms = multiply_off_diagonal(
            state.selectExpr("node", "direction AS value")
        )
        state = materialize(
            diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(
                    expr(f"sum({column}) AS {column}")
                    for column in diagonal_terms.columns[1:]
                )
            )
        )
        stats = state.selectExpr(*_STEP_AGGREGATES).first()
        if stats.worst <= tolerance:
            return state.selectExpr("node", "x AS value")
        alpha = stats.size / stats.curvature
        beta = max(
            0.0, 1 - (2 * alpha * stats.overlap - alpha**2 * stats.spread) / stats.size
        )
        residual_sql = f"(residual - {alpha!r}D * value)"
        state = state.selectExpr(
            "node",
            "diagonal",
            f"x + {alpha!r}D * direction AS x",
            f"{residual_sql} AS residual",
            f"{residual_sql} / diagonal + {beta!r}D * direction AS direction",
        )
    raise RuntimeError(f"The equations did not converge in {MAX_STEPS} steps.")
