"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
)


def _byte_classes(punctuation: int) -> bytes:
    overrides = dict.fromkeys(string.whitespace.encode(), 0) | dict.fromkeys(
        string.punctuation.encode(), punctuation
    )
    return bytes(overrides.get(byte, 1) for byte in range(256))


# Tokenization modes, as byte-to-class lookup tables. A word is a maximal run of one class; class 0 is a delimiter.
SPLIT_ON_WHITESPACE = _byte_classes(punctuation=1)
DROP_PUNCTUATION = _byte_classes(punctuation=0)
ISOLATE_PUNCTUATION = _byte_classes(punctuation=2)


def strings_from_buffers(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.StringArray:
    """Build an Arrow string array from a UTF-8 data buffer and its offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def strings_to_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = (
        filled := texts.fill_null("") if texts.null_count else texts
    ).buffers()
    if not len(texts) or data is None:
        return b"", np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * filled.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and covers the word range ``[bounds[t], bounds[t + 1])``.
    Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        class_table: bytes = SPLIT_ON_WHITESPACE,
        lower: bool = False,
    ) -> Words:
        """Tokenize the texts, lowercasing ASCII letters if ``lower`` is set. Null texts have no words."""
        data, offsets = strings_to_buffers(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.empty(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data.lower() if lower else data,
            offsets,
            np.searchsorted(starts, offsets),
            starts,
            boundaries[word_runs + 1],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        return strings_from_buffers(self.data, boundaries).take(
            np.arange(0, 2 * len(self.starts), 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining_bytes = (end - start).astype(np.uint64)
            return mix64(
                (chunks[start] << (64 - 8 * np.minimum(remaining_bytes, 8)))
                + remaining_bytes * GOLDEN_RATIO_64
            )

        hashes = hash_chunk(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        extra_chunk_counts = (
            self.ends[long_word_idx] - self.starts[long_word_idx] - 1
        ) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_hashes = hash_chunk(
            self.starts[word_idx] + 8 * concat_ranges(1, extra_chunk_counts),
            self.ends[word_idx],
        )
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window within a single text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return sizes_to_group_ids(counts), concat_ranges(self.bounds[:-1], counts)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position within the text and hash of each ``length``-word n-gram."""
        text_idx, ngram_starts = self.runs(length)
        return (
            text_idx,
            ngram_starts - self.bounds[text_idx],
            rolling_hashes(self.hashes(), length)[ngram_starts],
        )
