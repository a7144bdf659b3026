"""Tests for the corpus report queries on the sample tables."""

import hashlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_minhash import brute_force_duplicate_groups
from tests.llm.test_substrings import reference_substring_dedup, split
from tickerloom.llm import queries
from tickerloom.llm.bpe import Vocabulary
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(table, data_dir, column):
    arrow_table = pq.read_table(table.location(data_dir))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def collect_by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_substring_dedup_matches_brute_force(spark, sample_dir):
    texts = read_column_by_id(DOCUMENTS, sample_dir, "text")
    expected = {
        doc_id: (
            n_words := len(split(texts[doc_id])),
            n_words - len(deduped_words),
            digest(" ".join(deduped_words)),
        )
        for doc_id, deduped_words in reference_substring_dedup(texts, 20).items()
    }
    assert collect_by_id(queries.substring_dedup(spark, sample_dir)) == expected


def test_bpe_round_trip_matches_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.read().definition)
    expected = {}
    for doc_id, text in read_column_by_id(DOCUMENTS, small_dir, "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
    assert collect_by_id(queries.bpe_round_trip(spark, small_dir)) == expected


def test_near_duplicates_match_brute_force(spark, small_dir):
    expected = brute_force_duplicate_groups(
        read_column_by_id(DOCUMENTS, small_dir, "text"), 2
    )
    assert collect_by_id(queries.near_duplicate_documents(spark, small_dir)) == expected


def test_contamination_flags_verbatim_leaks_and_requires_ngram_overlap(
    spark, sample_dir
):
    def extract_ngrams(text):
        return set(zip(*(text.lower().split()[start:] for start in range(6))))

    texts = read_column_by_id(DOCUMENTS, sample_dir, "text")
    items = read_column_by_id(BENCHMARK, sample_dir, "text").values()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        set()
        < {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        <= flagged_ids
    )
    assert all(
        extract_ngrams(texts[doc_id]) & benchmark_ngrams for doc_id in flagged_ids
    )


def test_quality_classifier_held_out_recall_for_both_labels(spark, sample_dir):
    labels = read_column_by_id(LABELS, sample_dir, "quality")
    scores = queries.quality_scores(spark, sample_dir).collect()
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_language_classifier_held_out_accuracy(spark, sample_dir):
    languages = read_column_by_id(DOCUMENTS, sample_dir, "lang")
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_every_document_is_stored_in_a_shard(spark, small_dir):
    stored = (
        queries.document_shards(spark, small_dir)
        .select("doc_id", "text_sha256")
        .collect()
    )
    assert sorted(stored) == sorted(
        (doc_id, digest(text))
        for doc_id, text in read_column_by_id(DOCUMENTS, small_dir, "text").items()
    )
