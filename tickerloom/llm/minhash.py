"""Near-duplicate document detection with circulant MinHash, LSH banding and exact Jaccard verification.

Classic MinHash needs one permutation per signature coordinate. The circulant form needs only two: the first
scatters the shingles over a fixed range, and the second is shifted by one position for each coordinate. The
values of one shingle are then a contiguous slice of a single table. See Li and Li, "C-MinHash: Improving Minwise
Hashing with Circulant Permutation" (2022).

Documents with identical shingle sets are deduplicated first. Those that share an LSH bucket are then compared on
their full sets, in blocks of bounded size that return a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    every,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
)

from tickerloom.llm.arrays import is_run_start, sizes_to_group_ids, rolling_hashes
from tickerloom.llm.batches import (
    Columns,
    left_join_results,
    flat_map_texts,
    select_id_and_text,
    unique_column_name,
    with_text_results,
)
from tickerloom.llm.candidates import (
    min_reachable_ids,
    flag_minority_members,
    build_candidate_stars,
    stray_tiles,
)
from tickerloom.llm.words import Words
from tickerloom.operators.graph import connected_components
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import broadcast_if_small, materialize

# Size of the range that both permutations act on.
UNIVERSE = 1 << 20
# Target number of documents per block. A block holds fewer if their total shingle count exceeds BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 96
BLOCK_SHINGLES = 200_000
# Up to this many blocks of minority members per star, comparing them directly is cheaper than pruning first.
UNSCREENED_STRAY_BLOCKS = 16
# Shingles processed per chunk, so that the working arrays stay in the CPU cache.
_STRIDE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity and LSH settings for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace and
    with A-Z lowercased; a shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    ``threshold``. The number of bands of ``band_rows`` coordinates is chosen so that a pair exactly at the threshold
    has a false negative rate of ``miss_probability``; more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles and bands must not be empty, and the threshold must lie in (0, 1]."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = self.threshold**self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-collision_prob)
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.split(texts, lower=True)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                sets.append(
                    rolling_hashes(hashes[start : start + count], max(count, 1))
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[is_run_start(sorted_shingles)])
        return sets

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant one, which is padded with its own start to wrap around."""
        rng = np.random.default_rng(self.seed)
        initial, circulant = (
            rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2)
        )
        return initial, np.concatenate(
            (circulant, circulant[: self.bands * self.band_rows - 1])
        )

    def signatures(
        self, sets: list[np.ndarray], permutations: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return one signature row per set. Coordinate ``k`` is the minimum of ``circulant[initial[shingle] + k]``."""
        initial, circulant = permutations
        shifts = sliding_window_view(circulant, self.bands * self.band_rows)
        signatures = np.full((len(sets), shifts.shape[1]), UNIVERSE, np.uint32)
        for signature, shingles in zip(signatures, sets):
            positions = initial[shingles % UNIVERSE]
            for start in range(0, len(positions), _STRIDE):
                np.minimum(
                    signature,
                    shifts[positions[start : start + _STRIDE]].min(axis=0),
                    out=signature,
                )
        return signatures

    def links(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the pairwise match matrix of a small list of non-empty sets, using integer arithmetic."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersections * threshold.denominator
            >= (sizes + sizes[:, None] - intersections) * threshold.numerator
        )


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    A row is kept if its id equals its ``component_id``. A null or blank text has no shingles and no matches. A row
    with a null id has no matches either; its ``component_id`` is null and it is kept. Rows that share an id are
    treated as one document with the matches of all their texts, so duplicate rows get the same result.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("count"),
            first("n_shingles").alias("n_shingles"),
            first("buckets").alias("buckets"),
        )
    )
    canonical_ids = distinct_sets.filter("count > 1").select(
        "digest", col("id").alias("original")
    )
    exact_duplicates = salted_join(
        valid_sketches.select("digest", "id"),
        canonical_ids,
        ["digest"],
        ["id"],
        counts=distinct_sets,
    )
    components = _find_components(
        distinct_sets,
        exact_duplicates.select("id", "original"),
        select_id_and_text(documents, id_column, text_column),
        minhash,
    )
    component_id = coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps. For duplicate ids, keep the row whose text sorts first."""
    groups = near_duplicate_groups(
        select_id_and_text(documents, id_column, text_column), minhash, "id"
    )
    keep_column = unique_column_name(documents, "_verdict")
    keep_flags = groups.groupBy("id").agg(
        every("kept").alias(keep_column), F.count("*").alias("count")
    )
    duplicate_flags = materialize(
        keep_flags.filter(~col(keep_column) | (col("count") > 1)).drop("count")
    )
    flagged = left_join_results(
        documents,
        id_column,
        broadcast_if_small(duplicate_flags, duplicate_flags.count()),
    )
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(asc_nulls_last(text_column))
    )
    deduplicated = (
        flagged.filter(col(keep_column))
        .withColumn(keep_column, row_number)
        .filter(col(keep_column) == 1)
    )
    return (
        flagged.filter(col(keep_column).isNull())
        .drop(keep_column)
        .union(deduplicated.drop(keep_column))
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each ``id`` with the size and ``digest`` of its shingle set, and its LSH ``buckets``, one per band."""
    permutations = texts.sparkSession.sparkContext.broadcast(minhash.permutations())

    def sketch_batch(batch: pa.Array) -> Columns:
        sets = minhash.shingle_sets(batch)
        signatures = (
            minhash.signatures(sets, permutations.value).ravel().astype(np.uint64)
        )
        buckets = rolling_hashes(signatures, minhash.band_rows)[
            :: minhash.band_rows
        ].view(np.int64)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return (
            [len(shingles) for shingles in sets],
            digests,
            pa.FixedSizeListArray.from_arrays(buckets, minhash.bands),
        )

    return with_text_results(
        texts,
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
        "text",
    ).drop("text")


def _find_components(
    distinct_sets: DataFrame,
    exact_duplicates: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the connected ``component`` of every ``id`` that has a match.

    Each block of a candidate star is first compared internally and against the pivot. That resolves small stars, and
    large ones whose members are all connected. In other stars the remaining pairs are compared exactly, tile by tile.
    """
    load = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)), lit(0.5)
    )
    members = build_candidate_stars(
        distinct_sets.select(
            explode("buckets").alias("bucket"), "id", load.cast("float").alias("load")
        )
    )
    candidate_ids = materialize(members.select("id").distinct())
    texts = materialize(
        texts.join(
            broadcast_if_small(candidate_ids, candidate_ids.count()), "id", "left_semi"
        ).distinct()
    )

    assigned_blocks = expr("IF(id = pivot, sequence(0L, blocks - 1), array(block))")
    blocks = members.select("id", "pivot", explode(assigned_blocks).alias("block"))
    components = connected_components(
        exact_duplicates.union(_verify_candidates(blocks, texts, minhash))
    ).toDF("id", "component")

    large_star_members = members.filter("blocks > 1 AND id != pivot")
    if large_star_members.isEmpty():
        return components
    grouped = large_star_members.join(components, "id", "left").withColumn(
        "group", coalesce("component", "id")
    )
    unresolved = materialize(flag_minority_members(grouped))
    if not (max_minority_blocks := unresolved.agg(F.max("stray_blocks")).first()[0]):
        return components
    if max_minority_blocks > UNSCREENED_STRAY_BLOCKS:
        unresolved = flag_minority_members(
            materialize(_prune_candidates(unresolved, texts, minhash))
        )
    tiles = stray_tiles(unresolved).select("id", "pivot", "low", "high")
    return connected_components(
        components.union(_verify_candidates(tiles, texts, minhash))
    ).toDF("id", "component")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune comparisons that provably can't match, such as those among pages generated from one template.

    Only shingles that occur in multiple groups can connect two groups. Their count gives an upper bound on the size
    of any set a document can match, and the document is dropped if no member of its star is that small. Documents
    that can only match sets smaller than their own can't match each other, so they are merged into the null group.
    """

    def explode_shingles(ids: np.ndarray, batch: pa.Array, groups: pa.Array) -> Columns:
        sets = minhash.shingle_sets(batch)
        row_indices = sizes_to_group_ids(
            sizes := np.array([len(shingles) for shingles in sets])
        )
        return (
            ids[row_indices],
            groups.take(row_indices),
            sizes[row_indices],
            np.concatenate(sets).view(np.int64),
        )

    candidate_texts = texts.join(members.select("id", "group").distinct(), "id")
    shingles = flat_map_texts(
        candidate_texts,
        explode_shingles,
        "id long, group long, size long, shingle long",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), expr("min(group) < max(group) AS shared")
    )
    shared_shingles = materialize(shingle_stats.filter("shared"))
    max_match_size = col("count") * (1 + 1 / minhash.threshold) - col("size") + 0.5
    size_bounds = (
        salted_join(
            shingles,
            shared_shingles.select("shingle"),
            ["shingle"],
            ["id"],
            counts=shared_shingles,
        )
        .groupBy("id", "size")
        .count()
        .filter(max_match_size >= minhash.threshold * col("size"))
        .groupBy("id")
        .agg(
            F.min("size").alias("size"), F.max(max_match_size).alias("largest_partner")
        )
    )
    members_with_bounds = materialize(members.join(size_bounds, "id"))
    min_sizes = members_with_bounds.groupBy("pivot").agg(
        F.min("size").alias("smallest")
    )
    candidates = salted_join(members_with_bounds, min_sizes, ["pivot"], ["id"]).filter(
        "largest_partner >= smallest"
    )
    return candidates.withColumn(
        "group", expr("IF(largest_partner < size, NULL, group)")
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges connecting the matching documents of each group. All columns except ``id`` form the group key."""

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        root_ids = min_reachable_ids(
            minhash.links(minhash.shingle_sets(group["text"].combine_chunks())), ids
        )
        return pa.table(
            {"id": ids[ids != root_ids], "least": root_ids[ids != root_ids]}
        )

    group_columns = [column for column in groups.columns if column != "id"]
    return (
        groups.join(texts, "id")
        .groupBy(*group_columns)
        .applyInArrow(build_spanning_forest, "id long, least long")
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal excludes shingles unique to one set."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sizes_to_group_ids([len(shingle_set) for shingle_set in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(is_first[is_shared].sum()), _STRIDE):
        low, high = np.searchsorted(columns, (start, start + _STRIDE))
        incidence = np.zeros((len(sets), _STRIDE), np.float32)
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
