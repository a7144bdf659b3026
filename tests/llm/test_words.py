"""Tests for byte-level word tokenization and hashing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerloom.llm.batches import slice_by_text_bytes
from tickerloom.llm.words import ISOLATE_PUNCTUATION, DROP_PUNCTUATION, Words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\x00\x1c\u00a0", max_size=40), min_size=1))
def test_split_matches_regex_and_hashes_uniquely_identify_words(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    all_words = sum(expected, [])
    assert words.counts.tolist() == [len(matches) for matches in expected]
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    first, second = "a" * 8, "b" * 8
    text = f"{first}{second}{first} {first}{first}{second} {second}{first}{first} {'c' * 999}d {'c' * 999}e"
    assert len(set(Words.split(pa.array([text])).hashes())) == 5


def test_split_drops_or_isolates_punctuation():
    text = pa.array(["It's ÉASY!! ok"])
    assert Words.split(text, DROP_PUNCTUATION, lower=True).strings().to_pylist() == [
        "it",
        "s",
        "Éasy",
        "ok",
    ]
    assert Words.split(text, ISOLATE_PUNCTUATION).strings().to_pylist() == [
        "It",
        "'",
        "s",
        "ÉASY",
        "!!",
        "ok",
    ]


def test_slices_cover_all_rows_and_end_on_row_boundaries():
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc", "dddddd", "e"])
    assert list(slice_by_text_bytes(texts, 10)) == [
        slice(0, 3),
        slice(3, 6),
        slice(6, 7),
    ]
