"""Byte-pair encoding and decoding with a word-level vocabulary in the ``tokenizer.json`` format."""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    make_valid_utf8,
    rtrim,
    split,
    transform,
    unhex,
)
from tokenizers import Regex, normalizers, pre_tokenizers

from tickerloom.llm.arrays import sizes_to_offsets, to_list_array, concat_ranges
from tickerloom.llm.batches import Columns, with_text_results
from tickerloom.llm.words import Words

DEFAULT_FILE = "word_bpe_49k.json"
# Limits for each worker's cache of encoded pieces: number of entries (about 150 MB) and bytes per piece.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_PIECE_BYTES = 48

_SLICE_BYTES = 4 << 20
# Matches characters outside Latin, Greek and Cyrillic, the ranges that are stable across Unicode versions in use.
_UNSTABLE_CHAR_PATTERN = r"[^\x00-\x{52f}]"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


_WORD_BREAK = _pack_ids([-1])


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with NFC normalization, lowercasing and an end-of-word suffix."""

    definition: str

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a ``tokenizer.json`` file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        vocabulary = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )
        if (
            not vocabulary.word_end
            or (vocabulary.parts["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-case BPE vocabulary with word ends."
            )
        return vocabulary

    @cached_property
    def parts(self) -> dict:
        """The parsed tokenizer definition."""
        return json.loads(self.definition)

    @property
    def word_end(self) -> str | None:
        """The end-of-word token suffix."""
        return self.parts["model"].get("end_of_word_suffix")

    @property
    def special_ids(self) -> dict[str, int]:
        """The ids of the special tokens, which are matched in the raw text before normalization."""
        return {token["content"]: token["id"] for token in self.parts["added_tokens"]}

    @property
    def tokens(self) -> list[str]:
        """The token strings, indexed by id."""
        by_id = {
            token_id: token
            for token, token_id in (
                self.parts["model"]["vocab"] | self.special_ids
            ).items()
        }
        return [by_id.get(token_id, "") for token_id in range(max(by_id) + 1)]


def merge_symbols(
    symbols: list[int], merges: Sequence[Mapping[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges to adjacent symbols, lowest rank first and leftmost on ties.

    ``merges[a][b]`` is the rank of a pair and ``merged_ids[rank]`` is the resulting symbol.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue. Stale queue entries
    are skipped when popped, so n symbols take O(n log n).
    The sentinel -1 marks an empty slot, so the last entry of ``merges`` must be empty.
    """
    size = len(symbols)
    # One sentinel terminates both ends of the list: it is both the index after the last symbol and index -1.
    nodes = [*symbols, -1]
    next_index = [*range(1, size + 2)]
    prev_index = [*range(-1, size)]
    queue = [
        rank * size + left
        for left in range(size)
        if (rank := merges[nodes[left]].get(nodes[left + 1])) is not None
    ]
    heapify(queue)
    while queue:
        rank, left = divmod(heappop(queue), size)
        right = next_index[left]
        if merges[nodes[left]].get(nodes[right]) != rank:
            continue
        nodes[left] = merged = merged_ids[rank]
        nodes[right] = -1
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := merges[nodes[before]].get(merged)) is not None:
            heappush(queue, rank * size + before)
        if (rank := merges[merged].get(nodes[after])) is not None:
            heappush(queue, rank * size + left)
    return [symbol for symbol in nodes if symbol >= 0]


class Encoder:
    """Batch BPE encoder. Tokens never span whitespace, so each distinct word in a batch is encoded once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = vocabulary.parts["model"]
        ids = model["vocab"]
        self._merges = [{} for _ in range(max(ids.values()) + 2)]
        self._results = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._merges[ids[left]][ids[right]] = rank
            self._results.append(ids[left + right])
        self._inner = [ids[char] for char in byte_alphabet()]
        self._final = [ids[char + vocabulary.word_end] for char in byte_alphabet()]
        self._specials = vocabulary.special_ids
        self._known = {" ": _WORD_BREAK}

        pattern = vocabulary.parts["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        self._piece_or_space = regex.compile(f" |{pattern}")
        self._unusual = "|".join(
            [_UNSTABLE_CHAR_PATTERN, *(rf"\Q{token}\E" for token in self._specials)]
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = Words.split(texts)
        distinct = words.strings().dictionary_encode()
        slow_mask = pc.match_substring_regex(
            distinct.dictionary, self._unusual
        ).to_numpy(zero_copy_only=False)
        fast_ids = self._encode_plain(
            distinct.dictionary.filter(~slow_mask).to_pylist()
        )
        slow_ids = [
            self._encode_word(word) + _WORD_BREAK
            for word in distinct.dictionary.filter(slow_mask).to_pylist()
        ]
        ids = np.frombuffer(b"".join([fast_ids, *slow_ids]), np.int32)

        indices = np.argsort(np.argsort(slow_mask, kind="stable"))[
            distinct.indices.to_numpy()
        ]
        breaks = np.flatnonzero(ids < 0)
        sizes = (np.diff(breaks, prepend=-1) - 1)[indices]
        return to_list_array(
            ids[concat_ranges(breaks[indices] - sizes, sizes)],
            np.diff(sizes_to_offsets(sizes)[words.bounds]),
        )

    def _encode_plain(self, words: list[str]) -> bytes:
        """Fast path: encode plain words in bulk as packed ids, with a word break after each."""
        # The tokenizer lowercases each character independently, so it never produces a final sigma.
        normalized = (
            unicodedata.normalize("NFC", " ".join([*words, ""]))
            .replace("Σ", "σ")
            .lower()
        )
        return self._encode_pieces(self._piece_or_space.findall(normalized))

    def _encode_word(self, word: str) -> bytes:
        """Slow path: encode any word as packed ids, using the ``tokenizers`` Unicode tables to normalize and split."""
        for special, token_id in self._specials.items():
            if special in word:
                return _pack_ids([token_id]).join(
                    map(self._encode_word, word.split(special))
                )
        pieces = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(word))
        return self._encode_pieces([piece for piece, _ in pieces])

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        if len(self._known) > REMEMBERED_PIECES:
            self._known = {" ": _WORD_BREAK}
        get_cached = self._known.get
        return b"".join([get_cached(piece) or self._merge(piece) for piece in pieces])

    def _merge(self, piece: str) -> bytes:
        data = piece.encode()
        symbols = [*map(self._inner.__getitem__, data[:-1]), self._final[data[-1]]]
        packed = _pack_ids(merge_symbols(symbols, self._merges, self._results))
        if len(data) <= REMEMBERED_PIECE_BYTES:
            self._known[piece] = packed
        return packed


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without inserting tokens or truncating. Null or blank text has no tokens."""
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )

    def encode_batch(texts: pa.Array) -> Columns:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Vocabulary(broadcast.value["definition"])
            )
        ids = broadcast.value["encoder"].encode(texts)
        return ids, ids.value_lengths()

    result_ddl = "token_ids array<int>, n_tokens long"
    return with_text_results(
        documents, encode_batch, result_ddl, text_column, slice_bytes=_SLICE_BYTES
    )


def decode(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to space-separated token strings. Unknown ids are skipped, and null input returns null."""
    return array_join(_lookup_tokens(ids, vocabulary.tokens), " ")


def decode_to_text(ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to readable text: the normalized words, separated by spaces."""
    char_to_hex = {
        ord(char): f"{byte:02x}" for byte, char in enumerate(byte_alphabet())
    } | {ord(" "): "20"}
    specials = {token: f"{token} " for token in vocabulary.special_ids}
    word_end = vocabulary.word_end
    tokens = [
        specials.get(token, token.replace(word_end, " ")).translate(char_to_hex)
        for token in vocabulary.tokens
    ]
    return rtrim(
        make_valid_utf8(
            unhex(array_join(_lookup_tokens(ids, tokens), "")).cast("string")
        )
    )


def _lookup_tokens(ids: str | Column, tokens: list[str]) -> Column:
    """Map ids to tokens. The vocabulary is embedded in the plan as one literal to avoid a Python UDF or join."""
    lookup = split(lit(" ".join(tokens)), " ")
    return transform(ids, lambda token_id: get(lookup, token_id))
