"""Tests for near-duplicate vector detection, using brute-force pairwise comparison as the reference."""

import math
import pickle
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest

from tests.llm.corpus import brute_force_components, table, with_conflicting_columns
from tickerloom.llm.cap_filters import (
    ProductCode,
    Rotation,
    design_codes,
    normalize_rows,
)
from tickerloom.llm.embeddings import near_duplicate_vectors


def found(spark, rows):
    vectors_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )
    return list(
        map(
            tuple,
            near_duplicate_vectors(vectors_df, miss_probability=1e-7)
            .orderBy("vec_id")
            .collect(),
        )
    )


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(1)
    code = replace(ProductCode.draw(24, 5000, rng), height=0.55)
    unit_vectors = normalize_rows(rng.normal(size=(50, 24)))
    bases = np.hsplit(code.rotation.apply(np.eye(24)), 2)
    directions = [(basis @ block).T for basis, block in zip(bases, code.blocks)]
    filters = reduce(lambda acc, x: (acc[:, None] + x).reshape(-1, 24), directions)
    expected = np.nonzero(unit_vectors @ filters.T >= code.height)
    assert (
        len(code.blocks) == 2
        and len(expected[0]) > 100
        and np.allclose(np.linalg.norm(filters, axis=1), 1)
    )
    assert np.array_equal(code.decode(unit_vectors), expected)


def test_filters_meet_recall_target_at_similarity_threshold():
    codes = design_codes(64, 10**6, 0.95, 0.02, seed=0)
    axes = np.eye(64)
    i, j = np.triu_indices(64, 1)
    left = axes[i]
    right = 0.95 * axes[i] + math.sqrt(1 - 0.95**2) * axes[j]
    colliding_pairs = {
        row
        for code in codes
        for row, _ in set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
    }
    assert len(colliding_pairs) >= 0.94 * len(left)


@pytest.mark.parametrize("dimensions", [1, 64, 65, 389])
def test_rotation_is_orthogonal(dimensions):
    rotated = Rotation.draw(dimensions, np.random.default_rng(3)).apply(
        np.eye(dimensions)
    )
    assert np.allclose(rotated @ rotated.T, np.eye(dimensions))


def test_high_dimensional_codes_are_compact_and_find_sparse_pairs():
    codes = design_codes(1024, 10**4, 0.95, 0.02, seed=0)
    axes = np.eye(1024)
    left = axes[::2]
    right = 0.95 * axes[::2] + math.sqrt(1 - 0.95**2) * axes[1::2]
    colliding_pairs = {
        row
        for code in codes
        for row, _ in set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
    }
    assert len(colliding_pairs) >= 0.94 * len(left)
    assert len(pickle.dumps(codes)) < 16 << 20


def test_neighbor_counts_and_groups_match_brute_force(cluster_like):
    rng = np.random.default_rng(2)
    centers = normalize_rows(rng.normal(size=(300, 32)))
    large_cluster = centers[[0] * 300]
    small_clusters = np.repeat(centers[1:41], 3, axis=0)
    arc = np.outer(np.cos(np.arange(9) * 0.3), np.eye(32)[0]) + np.outer(
        np.sin(np.arange(9) * 0.3), np.eye(32)[1]
    )
    noise_specs = [
        (large_cluster, 0.04),
        (large_cluster, 0.02),
        (centers[[50] * 200], 0.01),
        (small_clusters, 0.04),
    ]
    noisy_clusters = [
        group + rng.normal(size=group.shape) * stddev for group, stddev in noise_specs
    ]
    vectors = rng.permutation(
        np.vstack((centers, *noisy_clusters, arc, centers[[0] * 90], 3 * centers[:5]))
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = brute_force_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (node, adjacency[node].sum() - 1, components[node], node == components[node])
        for node in components
    ]
    assert found(cluster_like, enumerate(vectors.tolist())) == expected


def test_dense_cluster_edges_are_counted_once_when_unrelated_vectors_come_first(spark):
    rng = np.random.default_rng(4)
    dense_cluster = (
        normalize_rows(rng.normal(size=(1, 32))) + rng.normal(size=(300, 32)) * 0.018
    )
    vectors = np.vstack(
        (rng.normal(size=(3000, 32)), dense_cluster, dense_cluster[:20])
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = brute_force_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (node, adjacency[node].sum() - 1, components[node], node == components[node])
        for node in components
    ]
    actual = found(spark, enumerate(vectors.tolist()))
    assert [
        (row, expected_row)
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


def test_invalid_vectors_and_different_dimensions_never_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 3.28e299],
        [1.0, -0.33],
        [1.0, 0.0, 0.0],
        [2.0],
        [5.0],
        [-1.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert found(spark, rows) == [
        (None, 0, None, True),
        *[(0, 1, 0, True)] * 2,
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *[(node, 0, node, True) for node in (6, *range(10, 22))],
    ]


def test_handles_empty_input(spark):
    assert found(spark, []) == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        near_duplicate_vectors(spark.range(1), threshold=0)
