"""Vectorized character n-gram hashing for batches of short strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_group_ids,
    concat_ranges,
    rolling_hashes,
)
from tickerloom.llm.words import strings_to_buffers


@dataclass(frozen=True)
class CharacterHashes:
    """Per-character hashes and string lengths for a batch of strings."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> CharacterHashes:
        """Hash each character, treating null strings as empty."""
        code_points = np.frombuffer(
            strings_to_buffers(strings)[0].decode().encode("utf-32-le"), "<u4"
        )
        return cls(
            mix64(code_points.astype(np.uint64)),
            pc.utf8_length(strings).fill_null(0).to_numpy().astype(np.int64),
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and hash of each n-gram of ``length`` characters, in input order."""
        counts = np.maximum(self.lengths - length + 1, 0)
        return (
            sizes_to_group_ids(counts),
            rolling_hashes(self.hashes, length)[
                concat_ranges(sizes_to_offsets(self.lengths)[:-1], counts)
            ],
        )
