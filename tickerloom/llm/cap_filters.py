"""Spherical-cap locality-sensitive filters based on structured random product codes.

A filter is a direction, and a unit vector passes it if their dot product exceeds a threshold (the cap height).
Similar vectors tend to pass the same filters. Selectivity requires far more filters than vectors, so they are never
enumerated: the randomly rotated coordinates are split into blocks, and a filter combines one low-dimensional random
direction per block. List decoding uses the per-block dot products to find exactly the filters that a vector passes.
See Becker et al., "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# A high filter-to-vector ratio keeps collisions between unrelated vectors rare.
FILTERS_PER_VECTOR = 40
MAX_BLOCK_DIRECTIONS = 2048
# The cap height is calibrated so that this fraction of vectors passes at least one filter per code. A code's filters
# are highly correlated, so many codes with short lists find more pairs per filter than a few with long lists.
COVERED_SHARE = 0.35
CALIBRATION_PAIRS = 4000
# Maximum number of coordinates rotated together.
ROTATION_WIDTH = 64


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be finite and non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Rotation:
    """A structured random rotation that avoids the quadratic memory and compute cost of a dense matrix.

    Each step permutes the coordinates, splits them into groups and multiplies each by one small orthogonal matrix.
    With a single group, the rotation is uniformly random. With more, repeated steps mix all the coordinates.
    """

    steps: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def draw(cls, dimensions: int, rng: np.random.Generator) -> Rotation:
        """Sample a permutation and an orthogonal matrix for each step."""
        n_groups = math.ceil(dimensions / ROTATION_WIDTH)
        n_steps = 1 + 2 * math.ceil(math.log(n_groups, ROTATION_WIDTH))
        return cls(
            [
                (
                    rng.permutation(dimensions),
                    _random_orthogonal_matrix(dimensions // n_groups, rng),
                )
                for _ in range(n_steps)
            ]
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the rotation to each row."""
        for permutation, matrix in self.steps:
            vectors = vectors.take(permutation, axis=1)
            grouped = vectors[:, : len(permutation) - len(permutation) % len(matrix)]
            grouped[:] = (grouped.reshape(-1, len(matrix)) @ matrix).reshape(
                grouped.shape
            )
        return vectors


@dataclass(frozen=True)
class ProductCode:
    """A rotation and one matrix per block of rotated coordinates, with a column for each direction."""

    rotation: Rotation
    blocks: list[np.ndarray]
    height: float = 0.0

    @classmethod
    def draw(
        cls, dimensions: int, n_filters: float, rng: np.random.Generator
    ) -> ProductCode:
        """Sample a random code with approximately ``n_filters`` unit-length filters."""
        n_blocks = max(1, math.ceil(math.log(n_filters, MAX_BLOCK_DIRECTIONS)))
        directions = rng.normal(
            size=(math.ceil(n_filters ** (1 / n_blocks)), dimensions)
        )
        blocks = [
            normalize_rows(block).T / math.sqrt(n_blocks)
            for block in np.array_split(directions, n_blocks, axis=1)
        ]
        return cls(
            Rotation.draw(dimensions, rng),
            [block.astype(np.float32) for block in blocks],
        )

    def block_products(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Compute the dot product of each vector with each direction, per block."""
        subvectors = np.array_split(
            self.rotation.apply(unit_vectors), len(self.blocks), axis=1
        )
        return [
            np.matmul(subvector, directions, dtype=np.float32)
            for subvector, directions in zip(subvectors, self.blocks)
        ]

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id for every filter that a vector passes.

        A filter prefix is pruned unless the best directions of the remaining blocks can still reach the cap height.
        Every remaining prefix therefore yields a result, and the cost scales with the output size.
        """
        products = self.block_products(unit_vectors)
        block_maxima = [block.max(axis=1) for block in products]
        slack = sum(block_maxima) - self.height
        rows = np.flatnonzero(slack >= 0)
        slack = slack[rows]
        filter_ids = np.zeros(len(rows), np.int64)
        for block, block_max in zip(products, block_maxima):
            prefix, direction = np.nonzero(
                block[rows] >= (block_max[rows] - slack)[:, None]
            )
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * block.shape[1] + direction
            slack = np.maximum(
                slack[prefix] - (block_max[rows] - block[rows, direction]), 0
            )
        return rows, filter_ids


def design_codes(
    dimensions: int, n_vectors: int, cosine: float, miss_probability: float, seed: int
) -> list[ProductCode]:
    """Build enough independent codes to meet ``miss_probability`` for pairs with the given cosine similarity.

    A pair is missed if it shares no filter. The codes are random rotations of one code, so the miss rate depends
    on a pair's angle, not its orientation. It is estimated from synthetic pairs, without reading the data.
    """
    rng = np.random.default_rng([seed, dimensions])
    # In low dimensions, more filters would make the caps narrower than the angle they must span.
    n_filters = min(FILTERS_PER_VECTOR * n_vectors, 2 ** min(dimensions / 2 + 1, 50))
    left, right = _random_pairs(dimensions, cosine, rng)
    while True:
        code = ProductCode.draw(dimensions, n_filters, rng)
        max_products = sum(block.max(axis=1) for block in code.block_products(left))
        code = replace(
            code, height=float(np.quantile(max_products, 1 - COVERED_SHARE)) - 1e-5
        )
        hits = [
            set(zip(*(column.tolist() for column in code.decode(side))))
            for side in (left, right)
        ]
        recall = len({row for row, _ in hits[0] & hits[1]}) / CALIBRATION_PAIRS
        if recall >= COVERED_SHARE / 10 or n_filters <= 4:
            n_codes = math.log(miss_probability) / math.log1p(
                -np.clip(recall, 1 / CALIBRATION_PAIRS, COVERED_SHARE)
            )
            return [
                replace(code, rotation=Rotation.draw(dimensions, rng))
                for _ in range(math.ceil(n_codes))
            ]
        n_filters /= 2


def _random_orthogonal_matrix(dimensions: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix from the uniform (Haar) distribution."""
    orthogonal, triangular = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    return orthogonal * np.sign(triangular.diagonal())


def _random_pairs(
    dimensions: int, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    left, other = (
        normalize_rows(rng.normal(size=(CALIBRATION_PAIRS, dimensions)))
        for _ in range(2)
    )
    if dimensions == 1:
        return left, left
    orthogonal = normalize_rows(
        other - left * (left * other).sum(axis=1, keepdims=True)
    )
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal
