"""Tests for substring deduplication against a brute-force reference implementation."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tickerloom.llm.batches import select_id_and_text
from tickerloom.llm.substrings import (
    _plan_buckets,
    _SuperKmers,
    remove_repeated_passages,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_substring_dedup(texts, window):
    seen, deduped_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = split(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return deduped_words


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 3000), (3, 20), (6, 4), (20, 2)]
)
def test_matches_brute_force_with_many_buckets_and_split_minimisers(
    cluster_like, window, vocabulary
):
    passage = random_text(45, seed=-1)
    texts = {
        7 * seed % 61
        - 9: f"{random_text(seed * 3, seed, vocabulary)} {passage * (seed % 3)}"
        for seed in range(60)
    }
    texts |= dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "again " * 3000, random_text(30_000, 1, vocabulary)], 100
        )
    )
    deduped = collect_dicts(
        remove_repeated_passages(
            documents(cluster_like, texts.items()), window, bucket_bytes=20_000
        )
    )
    assert {
        row["doc_id"]: split(row["text"]) for row in deduped
    } == reference_substring_dedup(texts, window)
    assert all(row["n_words"] == len(split(texts[row["doc_id"]])) for row in deduped)
    assert all(
        row["n_words"] - row["n_removed"] == len(split(row["text"])) for row in deduped
    )


def test_dedup_requires_twenty_shared_words_and_ignores_whitespace(spark):
    shared = random_text(20, 1)
    shared_prefix = shared.rpartition(" ")[0]
    texts = [
        shared,
        f"z {shared_prefix} y",
        f" x\n\n{shared.replace(' ', chr(9))}  y\n",
        shared.upper(),
    ]
    deduped = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(
            remove_repeated_passages(documents(spark, enumerate(texts)))
        )
    }
    assert deduped == {0: shared, 1: texts[1], 2: " x\n\ny\n", 3: texts[3]}


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    text = random_text(30, 1)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (2, text),
        (2, "short"),
        (3, None),
    ]
    deduped = collect_dicts(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, rows))
        ).orderBy("doc_id", "text")
    )
    assert [row["text"] for row in deduped] == [text, text, text, "", "", "short", None]
    assert preserves_conflicting_columns(deduped)


def test_removals_apply_per_text_when_doc_id_is_shared(cluster_like):
    passage = random_text(25, 1)
    clean = random_text(40, 2)
    rows = [
        (5, f"{passage} left"),
        (5, f"{passage} right"),
        (5, clean),
        (5, clean),
        (5, None),
        (6, f"{clean} end"),
    ]
    text_counts = Counter(
        row["text"]
        for row in collect_dicts(
            remove_repeated_passages(documents(cluster_like, rows))
        )
    )
    valid_outcomes = [f"{passage} left", "right"], ["left", f"{passage} right"]
    assert text_counts in [
        Counter([*outcome, clean, clean, None, "end"]) for outcome in valid_outcomes
    ]


def test_handles_empty_input(spark):
    deduped_df = remove_repeated_passages(documents(spark, []))
    assert (deduped_df.columns, deduped_df.count()) == (
        ["doc_id", "text", "n_words", "n_removed"],
        0,
    )


def test_super_kmers_cover_each_window_once_with_under_3x_word_replication():
    super_kmers = _SuperKmers.of(
        pa.array([random_text(50_000, 1)]), 20, np.empty(0, np.int64)
    )
    assert (super_kmers.first[0], super_kmers.stop[-1]) == (
        0,
        50_000,
    ) and np.array_equal(super_kmers.first[1:], super_kmers.stop[:-1] - 19)
    assert (super_kmers.stop - super_kmers.first).sum() < 2.95 * 50_000


def test_splits_only_hot_minimisers(spark):
    rows = [
        (seed, f"{random_text(60, seed)} {random_text(30, -1) * (seed % 3 == 0)}")
        for seed in range(900)
    ]
    num_buckets, hot_minimisers = _plan_buckets(
        select_id_and_text(documents(spark, rows), "doc_id", "text"), 20, 100_000
    )
    assert 8 <= num_buckets <= 16
    assert 1 <= len(hot_minimisers) <= 8
