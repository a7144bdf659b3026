"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tickerloom.llm import bpe

# Synthetic fragments covering special tokens, contractions, casing rules, combining marks and unusual whitespace.
FRAGMENTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'s", "'LL"]
FRAGMENTS += ["ΟΔΟΣ", "İ", "e\u0301", "\x1c", "\x85", " "]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merge_ranks = [{}, {2: 1, 4: 2, 1: 3}, {3: 0}, {}, {}, {}, {}, {}, {}]
    merged_ids = [4, 5, 6, 7]
    assert bpe.merge_symbols([1, 2, 3, 1, 2], merge_ranks, merged_ids) == [6, 5]
    assert bpe.merge_symbols([1, 1, 1], merge_ranks, merged_ids) == [7, 1]
    assert bpe.merge_symbols([], merge_ranks, merged_ids) == []


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=8), max_size=10).map("".join)
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, library, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids
    ]


def test_encoding_matches_reference_across_unicode_code_points(encoder, library):
    text = " ".join(
        f"a{chr(code_point)}!"
        for code_point in range(0x11000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert (
        encoder.encode(pa.array([text]))[0].as_py()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_dataframe_encode_and_decode_match_reference(cluster_like, vocabulary, library):
    long_word = "".join(random.Random(1).choices("aehnt", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        long_word,
        "so very long " * 100_000,
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(
            documents(cluster_like, [(None, text) for text in texts])
        ),
        vocabulary,
    )
    rows = collect_dicts(
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary))
    )
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    for row in rows:
        expected_ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (expected_ids, len(expected_ids))
        assert row["decoded"] == library.decode(expected_ids, skip_special_tokens=False)


def test_normalized_text_round_trips(spark, vocabulary):
    text = "naïve 日本語 words , 4 2 🙂 <|endoftext|> end"
    encoded_df = bpe.encode(documents(spark, [(1, text)]), vocabulary)
    assert (
        encoded_df.select(bpe.decode_to_text("token_ids", vocabulary)).first()[0]
        == text
    )


def test_decode_skips_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark, "n int, ids array<int>", [(1, [0, -1, None, 10**6, 1]), (2, None)]
    ).orderBy("n")
    assert [
        row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()
    ] == ['! "', None]


def test_handles_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).count() == 0


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
