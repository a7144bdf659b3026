"""Tests for MinHash deduplication, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    brute_force_components,
    random_text,
    with_conflicting_columns,
    words,
)
from tickerloom.llm import minhash
from tickerloom.llm.minhash import (
    UNIVERSE,
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(texts, length):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0
        < 4 * len(shingle_sets[a] | shingle_sets[b])
        <= 5 * len(shingle_sets[a] & shingle_sets[b])
    ]
    return {
        node: (len(shingle_sets[node]), group_id, node == group_id)
        for node, group_id in brute_force_components(shingle_sets, edges).items()
    }


def found(spark, texts, length):
    groups = near_duplicate_groups(
        documents(spark, texts.items()), MinHash(length)
    ).collect()
    return {row.doc_id: tuple(row)[1:] for row in groups}


def edited(tokens, n_edits, seed):
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    return " ".join(
        f"edit{seed}x{index}" if index in positions else word
        for index, word in enumerate(tokens)
    )


def test_signatures_match_circulant_definition_and_estimate_jaccard_similarity():
    hasher, tokens = MinHash(1), words(1500, 1, 10**9)
    shingle_sets = hasher.shingle_sets(
        pa.array([" ".join(tokens[:1200]), " ".join(tokens[300:])])
    )
    initial_perm, circulant_perm = permutations = hasher.permutations()
    signatures = hasher.signatures(shingle_sets, permutations)
    positions = initial_perm[shingle_sets[0] % UNIVERSE]
    assert signatures[0].tolist() == [
        circulant_perm[(positions + k) % UNIVERSE].min()
        for k in range(signatures.shape[1])
    ]
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.6, abs=0.08)


@pytest.mark.parametrize("length", [2, 5])
def test_groups_match_brute_force(cluster_like, length):
    chain_words = words(400, 0)
    long_doc_words = words(30_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        edited(long_doc_words, 0, 0),
        edited(long_doc_words, 100, 1),
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    texts += [edited(words(120, 2 + seed % 4), seed % 9, seed) for seed in range(60)]
    texts = {37 * index % 211 - 5: text for index, text in enumerate(texts)}
    assert found(cluster_like, texts, length) == brute_force_duplicate_groups(
        texts, length
    )


def test_threshold_is_inclusive(spark):
    a, b = words(11, 1), words(101, 2)
    texts = dict(enumerate(map(" ".join, [a, a[:9], b, b[:80]])))
    assert found(spark, texts, 2) == {
        0: (10, 0, True),
        1: (8, 0, False),
        2: (100, 2, True),
        3: (79, 3, True),
    }


@pytest.mark.parametrize("screened", [False, True])
def test_finds_duplicates_among_unmatched_members_of_skewed_bucket(
    cluster_like, monkeypatch, screened
):
    unmatched_ids = set()
    original_stray_tiles = minhash.stray_tiles

    def spy_stray_tiles(members_df):
        unmatched_ids.update(row.id for row in members_df.filter("stray").collect())
        return original_stray_tiles(members_df)

    monkeypatch.setattr(minhash, "stray_tiles", spy_stray_tiles)
    monkeypatch.setattr(minhash, "UNSCREENED_STRAY_BLOCKS", 0 if screened else 99)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(
        MinHash,
        "signatures",
        lambda self, sets, _: np.zeros((len(sets), self.bands * self.band_rows)),
    )
    texts = {seed: edited(words(100, 0), 1, seed) for seed in range(20)}
    texts |= {seed: edited(words(100, seed // 2), 1, seed) for seed in range(20, 50)}
    texts |= {50: random_text(101, -1), 51: random_text(81, -1)}
    templated = {
        seed: f"{random_text(85, -2)} {random_text(15, seed)}" for seed in range(60, 80)
    }
    assert found(cluster_like, texts | templated, 2) == brute_force_duplicate_groups(
        texts | templated, 2
    )
    assert unmatched_ids.isdisjoint(templated) == screened


def test_dedup_keeps_one_row_per_group_and_rows_without_id_or_text(spark):
    text = random_text(50, 1)
    other_text = random_text(50, 2)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (None, text),
        (None, text),
        (5, None),
        (6, ""),
        (7, other_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_rows = collect_dicts(drop_near_duplicates(docs_df).orderBy("doc_id"))
    assert [row["doc_id"] for row in deduped_rows] == [None, None, 4, 5, 6, 7]
    assert list(deduped_rows[0]) == docs_df.columns and preserves_conflicting_columns(
        deduped_rows
    )


def test_groups_include_null_id_and_duplicate_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
        )
    )
    assert (
        list(map(tuple, groups_df.orderBy("doc_id").collect()))
        == [(None, 1, None, True)] + [(1, 1, 1, True)] * 2
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
