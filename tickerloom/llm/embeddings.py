"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying exact cosine similarity.

Identical vectors are deduplicated first, and dense clusters are resolved by distance to a centroid. The remaining
vectors are compared in tiles of bounded size, which return link counts and a spanning forest rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    first,
    lit,
    md5,
    size,
    sqrt,
    try_divide,
    unhex,
    zip_with,
)

from tickerloom.llm.arrays import mix64, sizes_to_group_ids
from tickerloom.llm.candidates import (
    min_reachable_ids,
    flag_minority_members,
    build_candidate_stars,
    stray_tiles,
)
from tickerloom.llm.cap_filters import design_codes, normalize_rows
from tickerloom.operators.graph import connected_components
from tickerloom.operators.keyed import first_per_key
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import broadcast_if_small, materialize

BLOCK_VECTORS = 128
# Number of vectors decoded per batch.
_STRIDE = 256
_ROUNDING_TOLERANCE = 1e-9


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least ``threshold``.
    Pairs exactly at the threshold are missed with ``miss_probability``, and more similar pairs far less often.
    A row is kept if its id equals its ``component_id``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Rows with a null id
    have no links and a null ``component_id``, and are kept. Rows that share an id are treated as one, using their
    first valid vector in sort order.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "The threshold must lie in (0, 1] and the miss probability in (0, 1)."
        )
    rows = embeddings.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_rows = rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    hashed_rows = materialize(
        first_per_key(valid_rows, ["id"], ["vector"]).withColumn(
            "digest", unhex(md5(col("vector").cast("string")))
        )
    )
    unique_vectors = materialize(
        hashed_rows.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("count"),
            first("vector").alias("vector"),
        )
    )
    verified = materialize(
        _verify_candidates(
            build_candidate_stars(
                _assign_filter_buckets(
                    unique_vectors, threshold, miss_probability, seed
                )
            ),
            unique_vectors,
            threshold,
        )
    )
    components = connected_components(verified.select("id", "least")).toDF(
        "id", "component"
    )
    results_by_digest = (
        unique_vectors.join(
            verified.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "count - 1 + nvl(links, 0) AS links",
            "nvl(component, id) AS component",
        )
    )
    results_by_id = salted_join(
        hashed_rows.select("digest", "id"),
        results_by_digest,
        ["digest"],
        ["id"],
        counts=unique_vectors,
    )
    component = coalesce("component", "id")
    return rows.join(results_by_id, "id", "left").select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_filter_buckets(
    vectors: DataFrame, threshold: float, miss_probability: float, seed: int
) -> DataFrame:
    """Emit a ``bucket`` for each filter that a vector passes, using separate codes for each vector length."""
    length_counts = vectors.groupBy(size("vector")).agg(F.count("*")).collect()
    codes = {
        length: design_codes(length, count, threshold, miss_probability, seed)
        for length, count in length_counts
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[offset : offset + _STRIDE]
            for batch in batches
            for offset in range(0, len(batch), _STRIDE)
        ):
            lengths = chunk["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same_length_rows = chunk.filter(lengths == length)
                unit_vectors = _to_normalized_matrix(same_length_rows["vector"])
                for index, code in enumerate(codes[length]):
                    row_indices, filter_ids = code.decode(unit_vectors)
                    buckets = mix64(filter_ids.view(np.uint64)) + np.uint64(
                        length << 32 | index
                    )
                    yield pa.record_batch(
                        {
                            "bucket": buckets.view(np.int64),
                            "id": same_length_rows["id"].take(row_indices),
                        }
                    )

    assignments = vectors.select("id", "vector").mapInArrow(
        decode_batches, "bucket long, id long"
    )
    return assignments.withColumn("load", lit(1 / BLOCK_VECTORS))


def _verify_candidates(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return partial results for linked ids: ``links`` counts to sum, and the minimum reachable id (``least``)."""
    # Track each member's earlier pivots so that a pair is counted only in the first star it shares.
    preceding_frame = (
        Window.partitionBy("id")
        .orderBy("pivot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    members = members.withColumn(
        "earlier", collect_list("pivot").over(preceding_frame)
    ).join(vectors.drop("digest"), "id")
    members = materialize(members.withColumnRenamed("count", "copies"))
    small_stars = members.filter("blocks = 1").withColumns(
        {"low": lit(0), "high": lit(0)}
    )
    large_stars = members.filter("blocks > 1")
    if large_stars.isEmpty():
        return _compare_tiles(small_stars.withColumn("group", col("id")), threshold)
    cliques = materialize(_find_cliques(large_stars, threshold))
    clique_lookup = broadcast_if_small(cliques.select("id", "least"), cliques.count())

    # Pairs within a clique are already counted, so stars of any size must skip them to avoid double counting.
    def with_group_id(df: DataFrame) -> DataFrame:
        return df.join(clique_lookup, "id", "left").withColumn(
            "group", coalesce("least", "id")
        )

    tiles = stray_tiles(flag_minority_members(materialize(with_group_id(large_stars))))
    return (
        _compare_tiles(with_group_id(small_stars), threshold)
        .union(cliques)
        .union(_compare_tiles(tiles, threshold))
    )


def _find_cliques(members: DataFrame, threshold: float) -> DataFrame:
    """Link all vectors within half the threshold angle of the same centroid, without pairwise comparisons.

    Each vector is tested against the centroid of its first star, computed as the mean direction of the first block.
    """

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = _to_normalized_matrix(block["vector"].combine_chunks()).mean(axis=0)
        return pa.table({"pivot": block["pivot"][:1], "center": [centroid]})

    first_blocks = (
        members.filter("block = 0").select("pivot", "vector").groupBy("pivot")
    )
    centroids = first_blocks.applyInArrow(
        compute_centroid, "pivot long, center array<double>"
    )
    cosine = try_divide(
        dot("vector", "center"), sqrt(dot("vector", "vector") * dot("center", "center"))
    )
    clique_members = materialize(
        salted_join(
            first_per_key(members, ["id"], ["pivot"]),
            materialize(centroids),
            ["pivot"],
            ["id"],
        )
        .filter(
            cosine.between(
                math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE,
                1 + _ROUNDING_TOLERANCE,
            )
        )
        .select("pivot", "id", "copies")
    )
    totals = clique_members.groupBy("pivot").agg(
        F.sum("copies").alias("total"), F.min("id").alias("least")
    )
    return salted_join(clique_members, totals, ["pivot"], ["id"]).selectExpr(
        "id", "total - copies AS links", "least"
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Compute pairwise cosine similarities per tile, and count the links not counted by another tile or clique."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, blocks, groups, copies = (
            tile[name].to_numpy() for name in ("id", "block", "group", "copies")
        )
        unit_vectors = _to_normalized_matrix(tile["vector"].combine_chunks())
        adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
        adjacency |= adjacency.T
        count_mask = (
            adjacency
            & (groups != groups[:, None])
            & ~_pairwise_overlap(tile["earlier"].combine_chunks())
        )
        if tile["low"][0] != tile["high"][0]:
            count_mask &= blocks != blocks[:, None]
        results = pa.table(
            {
                "id": ids,
                "links": count_mask @ copies,
                "least": min_reachable_ids(adjacency, ids),
            }
        )
        return results.filter(adjacency.any(axis=1))

    tile_inputs = tiles.select(
        "pivot", "low", "high", "id", "block", "group", "copies", "earlier", "vector"
    )
    return tile_inputs.groupBy("pivot", "low", "high").applyInArrow(
        compare_tile, "id long, links long, least long"
    )


def _pairwise_overlap(lists: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of lists share a value."""
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(lists), len(values)), np.float32)
    incidence[sizes_to_group_ids(lists.value_lengths().to_numpy()), columns] = 1
    return incidence @ incidence.T > 0
