"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import pytest

import corpus_pipeline
from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tests.llm.test_language import generate_language_text
from tickerloom.llm import bpe
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS

ITEM = generate_language_text("aa", 15, 1)
PASSAGE = generate_language_text("aa", 55, 2)
ORIGINAL = generate_language_text("aa", 200, 3)
TEXTS = {
    1: ORIGINAL,
    2: "404 :-(",
    3: ORIGINAL,
    4: f"{ORIGINAL} kakakakakaka",
    5: f"{generate_language_text('aa', 80, 4)} {PASSAGE}",
    6: f"{PASSAGE}\n{generate_language_text('aa', 80, 5)}",
    7: PASSAGE,
    8: f"{generate_language_text('aa', 50, 6)} {ITEM}",
    9: generate_language_text("bb", 30_000, 7),
}


def corpus(spark, rows):
    return table(
        spark,
        DOCUMENTS.schema,
        [(doc_id, text, "aa", None, len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, BENCHMARK.schema, [(1, ITEM)]).write.parquet(
        BENCHMARK.location(str(tmp_path))
    )
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_text(spark, data_dir):
    corpus(spark, TEXTS.items()).write.parquet(DOCUMENTS.location(data_dir))
    encoded_df = corpus_pipeline.run(spark, data_dir)
    decoded_df = encoded_df.select(
        "doc_id", bpe.decode_to_text("token_ids", bpe.Vocabulary.read())
    )
    assert dict(decoded_df.collect()) == {
        1: ORIGINAL,
        5: TEXTS[5],
        6: generate_language_text("aa", 80, 5),
        9: TEXTS[9],
    }


def test_handles_empty_input(spark, data_dir):
    corpus(spark, []).write.parquet(DOCUMENTS.location(data_dir))
    assert corpus_pipeline.run(spark, data_dir).count() == 0


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 6),
        ("near_dedup", 9),
        ("substring_dedup", 10),
        ("decontamination", 11),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, data_dir, name, kept):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, ORIGINAL),
        (8, ORIGINAL),
        (8, ORIGINAL),
        (9, ORIGINAL),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows)).selectExpr(
        "*", "'mine' AS n_words"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert len(
        result_rows := collect_dicts(result_df)
    ) == kept and preserves_conflicting_columns(result_rows)
    assert all(
        row["n_words"] == "mine" and row["n_chars"] == len(row["text"] or "")
        for row in result_rows
    )


def test_tokenize_handles_null_and_duplicate_rows(spark, data_dir):
    docs_df = with_conflicting_columns(
        corpus(spark, [(None, None), (1, "a"), (1, "a")])
    ).selectExpr("*", "'mine' AS token_ids")
    assert sorted(
        row.n_tokens
        for row in corpus_pipeline.tokenize(spark, docs_df, data_dir).collect()
    ) == [0, 1, 1]
