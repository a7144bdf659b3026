"""Tests for the quality classifier and its FTRL optimizer."""

import math

import numpy as np
import pytest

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
from tickerloom.llm.linear import Ftrl
from tickerloom.llm.quality import score_quality, train_quality_model


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def generate_document_text(doc_id):
    """Generate synthetic prose for even IDs and one of two kinds of low-quality text for odd IDs."""
    if doc_id % 2 == 0:
        return random_text(60, doc_id, 300)
    return (
        "!! ".join(words(60, doc_id, 300)) if doc_id % 4 == 1 else f"only{doc_id} " * 60
    )


def test_ftrl_update_matches_hand_computed_example():
    optimizer = Ftrl(alpha=2, beta=1, l1=0.2, l2=0.25, steps=1)
    weights = optimizer.fit([(np.array([0, 1]), np.array([1.0, 0.3]))], np.array([1]))
    # The gradients are -0.5 and -0.15. The second is within the L1 threshold, so its weight stays zero.
    assert weights[:2].tolist() == pytest.approx(
        [(0.5 - 0.2) / ((1 + 0.5) / 2 + 0.25), 0]
    )


def test_shard_averaged_model_classifies_held_out_documents(cluster_like):
    docs_df = documents(
        cluster_like,
        [(doc_id, generate_document_text(doc_id)) for doc_id in range(300)],
    )
    labels_df = labels(cluster_like, [(n, 1 - n % 2) for n in range(200)])
    optimizer = Ftrl(shard_rows=50, steps=500)
    model = train_quality_model(docs_df, labels_df, 150, optimizer)
    held_out_rows = score_quality(docs_df.filter("doc_id >= 200"), model).collect()
    assert all(row.predicted == 1 - row.doc_id % 2 for row in held_out_rows)
    assert np.allclose(
        train_quality_model(docs_df.repartition(7), labels_df, 150, optimizer).weights,
        model.weights,
    )


def test_scores_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, random_text(200_000, 1)),
        (None, "one"),
        (3, "one"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels_df = labels(
        spark,
        [(0, 0), (1, 0), (3, 1), (3, 1), (4, None), (5, 7), (6, 1), (None, 1), (99, 0)],
    )
    scored_rows = collect_dicts(
        score_quality(
            docs_df, train_quality_model(docs_df, with_conflicting_columns(labels_df))
        )
    )
    score_by_text = {row["text"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and preserves_conflicting_columns(
        scored_rows, "score"
    )
    assert all(
        0 <= row["score"] == score_by_text[row["text"]] <= 1 for row in scored_rows
    )
    assert score_by_text[None] == score_by_text[""] < 0.5 < score_by_text["one"]


def test_untrained_model_scores_one_half_and_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, "some text")])
    model = train_quality_model(docs_df, labels(spark, []))
    assert tuple(score_quality(docs_df, model).first())[2:] == (0.5, 1)
    assert score_quality(docs_df, model, math.nextafter(0.5, 1)).first().predicted == 0
    assert score_quality(documents(spark, []), model).count() == 0
