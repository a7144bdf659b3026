"""Tests for benchmark decontamination, using brute-force alignment of all document-item pairs as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tickerloom.llm import decontamination
from tickerloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    smith_waterman,
)


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def reference_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for index, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[index] + (2 if item_word == passage_word else -1),
                    prev_row[index + 1] - 1,
                    row[index] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_smith_waterman_matches_reference(item, passage):
    assert smith_waterman(
        np.array(item), np.array(passage)
    ) == reference_alignment_score(item, passage)


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 7), max_size=15)] * 2)
def test_alignment_score_never_exceeds_pruning_bound(item, passage):
    assert decontamination._alignment_upper_bound(
        np.array(item), np.array(passage)
    ) >= reference_alignment_score(item, passage)


def test_edited_copy_scores_match_full_alignment(cluster_like):
    items = [words(20 + 5 * seed, seed) for seed in range(6)]
    edits = [
        lambda item: item,
        lambda item: [
            "other" if index % 5 == 4 else word for index, word in enumerate(item)
        ],
        lambda item: [word for index, word in enumerate(item) if index % 6 != 5],
        lambda item: [*item[:9], "an", "added", "clause", *item[9:]],
        lambda item: item[: (len(item) + 1) // 2],
        lambda item: item[: len(item) // 2 - 1],
        lambda item: item[3:16],
        lambda item: item[3:15],
        lambda item: item[::-1],
    ]
    copies = [edit(item) for item in items for edit in edits]
    texts = [
        [*words(50, 100 + seed), *copy, *words(seed, 200 + seed)]
        for seed, copy in enumerate(copies)
    ]
    expected = {
        (doc_id, item_id): raw_score / (2 * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (raw_score := reference_alignment_score(item, text)) >= min(len(item), 26)
    }
    docs_df = documents(cluster_like, enumerate(map(" ".join, texts)))
    matches_df = find_contamination(
        docs_df, benchmark(cluster_like, enumerate(map(" ".join, items)))
    )
    assert len(expected) == 41
    assert {
        (row.doc_id, row.item_id): row.score for row in matches_df.collect()
    } == pytest.approx(expected)


def test_detects_frequent_item_but_ignores_common_phrase(cluster_like):
    phrase = "which of the following is true"
    item = f"{phrase} {random_text(20, -1)}"
    rows = [
        (seed, f"{random_text(10, seed)} {phrase if seed % 3 else item}")
        for seed in range(600)
    ]
    matches_df = find_contamination(
        documents(cluster_like, rows), benchmark(cluster_like, [(1, item)])
    )
    assert sorted(row.doc_id for row in matches_df.collect()) == list(range(0, 600, 3))


@pytest.mark.parametrize("repeats", [11, 2000])
def test_detects_excerpts_regardless_of_frequency(spark, repeats):
    items = [words(59, -seed) for seed in range(1, 7)]
    # Synthetic leaks. The first is one word too short to match, and the last has only one intact trigram.
    excerpts = [
        items[0][20:32],
        items[1][:13],
        items[2][20:36],
        items[3][-14:],
        [*items[4][20:27], "other", *items[4][28:35]],
        [
            "other" if index and index % 3 == 0 else word
            for index, word in enumerate(items[5][:27])
        ],
    ]
    # Add standalone trigrams so that the edited spans have rarer n-grams than any found in their copies.
    passages = [
        *excerpts * repeats,
        items[4][26:29],
        *(items[5][start : start + 3] for start in range(1, 27)),
    ]
    rows = [
        (doc_id, " ".join(["before", *passage, "after"]))
        for doc_id, passage in enumerate(passages)
    ]
    scores = [
        reference_alignment_score(item, excerpt) / (2 * len(item))
        for item, excerpt in zip(items, excerpts)
    ]
    expected = [
        (doc_id, doc_id % 6, scores[doc_id % 6])
        for doc_id in range(6 * repeats)
        if doc_id % 6
    ]
    matches = find_contamination(
        documents(spark, rows), benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert len(matches) == len(expected)
    assert sorted(map(tuple, matches)) == expected


def test_batches_alignment_for_document_containing_entire_benchmark(spark, monkeypatch):
    items = [random_text(15, seed) for seed in range(1200)]
    captured_dfs = []
    original_flat_map_texts = decontamination.flat_map_texts

    def spy_flat_map_texts(texts_df, *args):
        captured_dfs.append(texts_df)
        return original_flat_map_texts(texts_df, *args)

    monkeypatch.setattr(decontamination, "flat_map_texts", spy_flat_map_texts)
    matches_df = find_contamination(
        documents(spark, [(7, "\n".join(items))]), benchmark(spark, enumerate(items))
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (7, item_id, 1.0) for item_id in range(1200)
    ]
    assert captured_dfs[-1].count() == 3


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    item = random_text(12, 1)
    reformatted = f"{random_text(40_000, 2)}\n({item.upper().replace(' ', ', ')})"
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS[:5]),
                (None, item),
                (8, reformatted),
                (8, reformatted),
            ],
        )
    )
    benchmark_df = with_conflicting_columns(
        benchmark(
            spark,
            [(5, item), (5, item), (4, item), (None, item), (1, None), (2, "one")],
        )
    )
    flagged_rows = collect_dicts(
        flag_contaminated(docs_df, benchmark_df).orderBy("doc_id")
    )
    actual = [
        (row["contaminated"], row["item_id"], row["score"]) for row in flagged_rows
    ]
    assert actual == [(False, None, None)] * 6 + [(True, 4, 1.0)] * 2
    assert preserves_conflicting_columns(flagged_rows, "score")
    clean_rows = collect_dicts(drop_contaminated(docs_df, benchmark_df))
    assert (
        len(clean_rows) == 6
        and list(clean_rows[0]) == docs_df.columns
        and preserves_conflicting_columns(clean_rows)
    )


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(20, 1))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert flag_contaminated(documents(spark, []), benchmark(spark, rows)).count() == 0
