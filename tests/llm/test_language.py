"""Tests for language identification, using three synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.building import collect_dicts
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tickerloom.llm import crf
from tickerloom.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

SYLLABLES = {
    "aa": ["ka", "ki", "to", "mu"],
    "bb": ["sch", "ung", "ei", "ö"],
    "cc": ["да", "но", "ри", "ж"],
}


def generate_language_text(lang, count, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    )


def make_labelled_df(spark, rows):
    return table(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            f"{generate_language_text(lang, 15, seed)} ok {generate_language_text(lang, 15, -seed)}",
            lang,
        )
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    edge_case_rows = [
        rows[0],
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (generate_language_text("aa", 9), None),
        (generate_language_text("aa", 50_000), "aa"),
    ]
    return train_language_model(
        with_conflicting_columns(make_labelled_df(spark, rows + edge_case_rows))
    )


@pytest.mark.parametrize("segment", [1, 3, crf.SEGMENT])
def test_forward_backward_matches_brute_force(monkeypatch, segment):
    monkeypatch.setattr(crf, "SEGMENT", segment)
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        scores = [
            emissions[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            posteriors[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    lattice = crf.Lattice.of(
        emissions.T,
        np.concatenate([np.arange(length) == 0 for length in lengths]),
        transitions,
    )
    assert np.allclose(lattice.posteriors().T, posteriors) and np.allclose(
        lattice.expected_moves(), transition_counts
    )


def test_model_favors_same_language_transitions(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        model.transitions.diagonal().min()
        > model.transitions[~np.eye(3, dtype=bool)].max() + 1
    )


def test_labels_code_switched_text_and_resolves_shared_words_from_context(spark, model):
    text = f"{generate_language_text('aa', 3)} ok {generate_language_text('aa', 3)} 42 {generate_language_text('cc', 6).upper()}, ok {generate_language_text('cc', 6)} {generate_language_text('bb', 5)}!"
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert list(map(tuple, row.lang_spans)) == [
        (0, 7, "aa"),
        (8, 21, "cc"),
        (21, 26, "bb"),
    ]
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(13 / 25, abs=0.02))


def test_handles_edge_case_rows(cluster_like, model):
    expected = {
        None: "und",
        "": "und",
        " \n": "und",
        "12 🙂 \u0301": "und",
        "Kaki": "aa",
        generate_language_text("bb", 60_000): "bb",
    }
    docs_df = with_conflicting_columns(
        documents(cluster_like, [(None, text) for text in [*expected, *expected]])
    )
    rows = collect_dicts(identify_languages(docs_df, model))
    assert {row["text"]: row["lang_pred"] for row in rows} == expected
    assert all(
        (row["score"] == 0) if row["lang_pred"] == "und" else (0.8 < row["score"] <= 1)
        for row in rows
    )
    assert len(rows) == 12 and preserves_conflicting_columns(rows, "score")


def test_drops_texts_without_dominant_language(spark, model):
    texts = [
        generate_language_text("aa", 9),
        None,
        "1 2 3",
        " ".join(generate_language_text(lang, 9) for lang in SYLLABLES),
    ]
    filtered_rows = collect_dicts(
        filter_by_language_score(
            with_conflicting_columns(documents(spark, enumerate(texts))), model
        )
    )
    assert [row["doc_id"] for row in filtered_rows] == [
        0
    ] and preserves_conflicting_columns(filtered_rows)


def test_handles_empty_inputs(spark, model):
    untrained_model = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).count() == 0
