"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Every benchmark word n-gram is a seed, regardless of frequency, because leaked passages often have no rare n-grams.
A single scan finds the seed positions, and documents are joined to items on their shared seeds. Smith-Waterman
alignment then verifies the passages around the seeds, skipping those with too little word overlap to match. Words
are normalized by removing ASCII punctuation and lowercasing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
)

from tickerloom.llm.arrays import sizes_to_offsets, isin_sorted, sizes_to_group_ids
from tickerloom.llm.batches import (
    Columns,
    left_join_results,
    flat_map_texts,
    select_id_and_text,
    slice_by_text_bytes,
    unique_column_name,
)
from tickerloom.llm.words import DROP_PUNCTUATION, Words
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import broadcast_if_small, materialize

# Alignment scores for a word match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum number of 64-bit cells (32 MB) in the Bloom filter that prefilters n-grams during the scan.
MAX_FILTER_CELLS = 1 << 22
# Candidate items per batch. A document is sent to the aligner and tokenized once per batch.
ITEMS_PER_ROW = 512

_ALIGNMENTS = "id long, item_id long, score double"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    An alignment must reach both the fraction ``min_score`` of an exact match's score and the score of ``min_words``
    matching words. The score of ``enough_words`` matching words is sufficient for any item length. Items shorter than
    ``min_words`` must match exactly. Items shorter than ``seed_words`` are ignored, as they could match by chance.

    A match is detected if it shares ``seed_words`` consecutive words with the item, regardless of corpus frequency.
    """

    seed_words: int = 3
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_points(self, n_words: int) -> float:
        """Return the minimum raw alignment score needed to match an item with ``n_words`` words."""
        return MATCH * max(
            min(self.min_score * n_words, self.enough_words),
            min(self.min_words, n_words),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching document and ``item_id``, with the best ``score`` from 0 to 1.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents and items with a null id or no words never
    match. For duplicate ids, the best match is used.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    items = select_id_and_text(benchmark, "item_id", "text")
    items = materialize(items.distinct())
    seeds = materialize(
        _ngram_positions(items, matching.seed_words)
        .selectExpr("id AS item_id", "gram")
        .distinct()
    )
    doc_ngrams = materialize(_ngram_positions(texts, matching.seed_words, seeds))
    seed_hits = salted_join(doc_ngrams, seeds, ["gram"], ["id"])
    candidates = materialize(
        seed_hits.groupBy("id", "item_id").agg(
            collect_set("position").alias("positions")
        )
    )
    matches = _align_candidates(candidates, texts, items, matching)
    return matches.groupBy(col("id").alias(id_column), "item_id").agg(
        F.max("score").alias("score")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and the best match's ``item_id`` and ``score`` (null if none). Ties use the lowest id."""
    matches = find_contamination(
        documents, benchmark, matching, id_column, text_column
    ).toDF("id", "item_id", "score")
    best_matches = materialize(
        matches.groupBy("id").agg(
            min_by("item_id", struct(-col("score"), "item_id")).alias("item_id"),
            F.max("score").alias("score"),
        )
    )
    flagged = left_join_results(
        documents.withColumn("contaminated", lit(None)),
        id_column,
        broadcast_if_small(best_matches, best_matches.count()),
    )
    return flagged.withColumn("contaminated", col("score").isNotNull())


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents matched by ``find_contamination`` and return the remaining rows unchanged."""
    join_key = unique_column_name(documents)
    matches = find_contamination(documents, benchmark, matching, id_column, text_column)
    matches = materialize(matches.select(col(id_column).alias(join_key)).distinct())
    return documents.join(
        broadcast_if_small(matches, matches.count()),
        col(id_column) == col(join_key),
        "left_anti",
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> int:
    """Return the best local alignment score of two word sequences.

    The scoring matrix is computed one row per item word. The gap penalty is linear, so a cumulative
    maximum handles all gaps within a row in one pass.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row, best_score = np.zeros_like(gap_penalties), 0
    for word in item:
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best_score = max(best_score, row.max())
    return int(best_score)


def _words(texts: pa.Array) -> Words:
    return Words.split(texts, DROP_PUNCTUATION, lower=True)


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text, tokenizing one slice of the input at a time."""
    for rows in slice_by_text_bytes(texts):
        words = _words(texts[rows])
        yield from np.split(words.hashes(), words.bounds[1:-1])


def _ngram_positions(
    texts: DataFrame, length: int, seeds: DataFrame | None = None
) -> DataFrame:
    """Return each n-gram's ``id``, ``position`` and hash (``gram``), applying a Bloom filter of ``seeds`` if given."""
    bloom_filter = (
        None
        if seeds is None
        else seeds.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    )

    def extract_ngrams(ids: np.ndarray, batch: pa.Array) -> Columns:
        text_indices, positions, hashes = _words(batch).ngrams(length)
        hashes, selected = hashes.view(np.int64), slice(None)
        if bloom_filter is not None:
            cell = bloom_filter.value[(hashes >> 24) % len(bloom_filter.value)]
            selected = np.flatnonzero(
                np.bitwise_and.reduce(
                    [cell >> ((hashes >> shift) & 63) for shift in (0, 6, 12, 18)]
                )
                & 1
            )
        return ids[text_indices[selected]], positions[selected], hashes[selected]

    return flat_map_texts(texts, extract_ngrams, "id long, position int, gram long")


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets four bits of one cell per n-gram. The exact join removes any false positives."""
    cells = np.zeros(min(8 * ngrams.count() + 1, MAX_FILTER_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    cell_index = pmod(shiftright("gram", 24), lit(len(cells)))
    cell_masks = ngrams.groupBy(cell_index).agg(bit_or(expr(bitmask_sql))).toArrow()
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _align_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the ``id``, ``item_id`` and ``score`` of candidate pairs that match near a seed."""
    batch_index = floor(
        row_number().over(Window.partitionBy("id").orderBy("item_id")) / ITEMS_PER_ROW
    )
    candidate_batches = (
        salted_join(candidates, items.toDF("item_id", "item"), ["item_id"], ["id"])
        .withColumn("part", batch_index)
        .groupBy("id", "part")
        .agg(collect_list(struct("item_id", "item", "positions")).alias("candidates"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id"), candidates.count()),
        "id",
        "left_semi",
    )
    return flat_map_texts(
        candidate_texts.join(candidate_batches, "id").drop("part"),
        partial(_align_batch, matching),
        _ALIGNMENTS,
    )


def _align_batch(
    matching: MatchConfig, ids: np.ndarray, texts: pa.Array, candidates: pa.ListArray
) -> Columns:
    text_indices = sizes_to_group_ids(candidates.value_lengths().to_numpy())
    item_ids, items, positions = candidates.flatten().flatten()
    text_words = list(_word_hashes(texts))
    scores = np.array(
        [
            _score_near_seeds(
                item, text_words[text_index], np.sort(seed_positions), matching
            )
            for text_index, item, seed_positions in zip(
                text_indices, _word_hashes(items), positions.to_pylist()
            )
        ]
    )
    match_indices = np.flatnonzero(scores)
    return (
        ids[text_indices[match_indices]],
        item_ids.take(match_indices),
        scores[match_indices],
    )


def _score_near_seeds(
    item: np.ndarray,
    text: np.ndarray,
    seed_positions: np.ndarray,
    matching: MatchConfig,
) -> float:
    """Return the best match's score as a fraction of an exact match's score, or 0 if there is no match."""
    if len(item) < matching.seed_words:
        return 0.0
    # Beyond this span, gap penalties cancel out an alignment's entire score.
    max_span = len(item) * (1 - MATCH // GAP)
    clusters = np.split(
        seed_positions, np.flatnonzero(np.diff(seed_positions) > 2 * max_span) + 1
    )
    passages = (
        text[max(0, cluster[0] - max_span) : cluster[-1] + max_span]
        for cluster in clusters
    )
    threshold = matching.needed_points(len(item))
    best_score = max(
        (
            smith_waterman(item, passage)
            for passage in passages
            if _alignment_upper_bound(item, passage) >= threshold
        ),
        default=0,
    )
    return best_score / (MATCH * len(item)) if best_score >= threshold else 0.0


def _alignment_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the maximum subarray sum, scoring any passage word found in the item as a match."""
    prefix_sums = sizes_to_offsets(
        np.where(isin_sorted(passage, np.sort(item)), MATCH, max(MISMATCH, GAP))
    )
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())
