"""Exact substring deduplication using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the minimum rank among its short word
n-grams. Identical windows share a minimiser, as do most adjacent ones. Consecutive windows with the same
minimiser form a super-k-mer, which is shuffled to the minimiser's bucket as one string. Each word is thus shuffled
fewer than three times, instead of once per window that covers it. Each bucket then unpacks and sorts its windows.
Hashes are only used to partition and sort: windows are duplicates only if their words match exactly.

See Li et al., "Memory Efficient Minimum Substring Partitioning" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct, when, xxhash64

from tickerloom.llm.arrays import (
    sizes_to_offsets,
    isin_sorted,
    to_list_array,
    mix64,
    is_run_start,
    concat_ranges,
    rolling_hashes,
    run_start_indices,
)
from tickerloom.llm.batches import (
    Columns,
    arrow_schema,
    left_join_results,
    flat_map_texts,
    unique_column_name,
    with_text_results,
)
from tickerloom.llm.words import Words, strings_to_buffers, strings_from_buffers
from tickerloom.runtime import broadcast_if_small, materialize

MINIMISER_WORDS = 4
# Target average size of a bucket, in bytes of packed text.
BUCKET_BYTES = 6 << 20
# Super-k-mers sampled per average bucket to estimate minimiser loads. The estimate never affects results.
SAMPLES_PER_BUCKET = 128
# Maximum number of skewed minimisers to split (a 32 MB broadcast). With a cap of N, any other has < 1/N of the corpus.
MAX_SPLIT_MINIMISERS = 4_000_000
# Bytes of text packed per batch. Larger batches produce larger payloads, which compress better.
PACKING_BYTES = 3 << 20

_SPAN_SCHEMA = "id long, variant long, start int, length int"
_PAYLOAD_SCHEMA = "bucket long, count int, payload binary"
# Metadata serialized with each super-k-mer, which spans ``length`` words of its document from word ``start``.
_SPAN_DTYPES = {
    "id": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "length": np.int32,
}
_POSITION_SORT_KEYS = ("id", "variant", "start")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all words in windows that also occur earlier. Adds ``n_words`` (before removal) and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means in a document with a
    smaller id, or at a lower position in the same document. Each word is removed with its trailing whitespace;
    all other bytes are preserved.

    Null texts stay null and have no words. Rows with a null id are neither compared nor modified. Duplicate rows
    count as one document and get the same result. Distinct texts sharing an id are separate documents, ordered by hash.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    key_column = unique_column_name(documents, "_key")
    spans_column = unique_column_name(documents, "_spans")
    keyed_df = _with_keys(documents, key_column, id_column, text_column)
    texts = keyed_df.select(
        f"{key_column}.id", col(text_column).alias("text"), f"{key_column}.variant"
    ).dropna(subset="id")
    spans_by_document = materialize(
        _repeated_spans(texts, window, bucket_bytes)
        .groupBy("id", "variant")
        .agg(collect_list(struct("start", "length")).alias(spans_column))
    )
    joined_df = left_join_results(
        keyed_df,
        key_column,
        spans_by_document.select(struct("id", "variant").alias("id"), spans_column),
    )
    result_schema = f"`{text_column}` string, n_words long, n_removed long"
    return with_text_results(
        joined_df, _remove_spans, result_schema, text_column, spans_column
    ).drop(key_column, spans_column)


def _with_keys(
    documents: DataFrame, key_column: str, id_column: str, text_column: str
) -> DataFrame:
    """Add an (``id``, ``variant``) key. ``variant`` is the text hash for duplicate ids, else 0 to avoid hashing."""
    doc_id = col(id_column).cast("long").alias("id")
    duplicate_ids = materialize(
        documents.groupBy(doc_id)
        .agg(F.count("*").alias(key_column))
        .filter(col(key_column) > 1)
    )
    variant = (
        when(col(key_column).isNotNull(), xxhash64(text_column))
        .otherwise(0)
        .alias("variant")
    )
    joined_df = left_join_results(
        documents, id_column, broadcast_if_small(duplicate_ids, duplicate_ids.count())
    )
    return joined_df.withColumn(key_column, struct(doc_id, variant))


def _repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the word spans covered by duplicate windows, per ``id`` and ``variant``. Spans may overlap."""
    num_buckets, skewed_minimisers = _plan_buckets(
        texts.drop("variant"), window, bucket_bytes
    )
    skewed_minimisers = texts.sparkSession.sparkContext.broadcast(skewed_minimisers)
    schema = arrow_schema(_SPAN_SCHEMA)

    def pack_batch(ids: np.ndarray, batch: pa.Array, variants: pa.Array) -> Columns:
        return _pack_payloads(
            ids,
            variants.to_numpy(),
            _SuperKmers.of(batch, window, skewed_minimisers.value),
            num_buckets,
        )

    def find_spans(
        payload_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for spans in _bucket_spans(payload_batches, window):
            yield spans.select(schema.names).cast(schema)

    return (
        flat_map_texts(texts, pack_batch, _PAYLOAD_SCHEMA, PACKING_BYTES)
        .groupBy("bucket")
        .applyInArrow(find_spans, _SPAN_SCHEMA)
    )


@dataclass(frozen=True)
class _SuperKmers:
    """The super-k-mers of a batch, each with a text index, a word range ``[first, stop)`` and a minimiser."""

    words: Words
    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    minimiser: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, window: int, skewed_minimisers: np.ndarray
    ) -> _SuperKmers:
        """Extract super-k-mers. Windows with a skewed minimiser use their own hash, to spread across all buckets."""
        words = Words.split(texts)
        ngram_length = min(MINIMISER_WORDS, window)
        hashes = words.hashes()
        text_idx, window_starts = words.runs(window)
        minimiser = _sliding_min(
            _gram_ranks(hashes, ngram_length), window - ngram_length + 1
        )[window_starts].view(np.int64)
        if (is_skewed := isin_sorted(minimiser, skewed_minimisers)).any():
            minimiser[is_skewed] = rolling_hashes(hashes, window)[
                window_starts[is_skewed]
            ].view(np.int64)
        # Periodic text keeps the same minimiser indefinitely. Capping the run length splits it into duplicate chunks.
        run_starts = np.flatnonzero(
            (
                np.arange(len(window_starts))
                - run_start_indices(is_run_start(text_idx, minimiser))
            )
            % window
            == 0
        )
        stop = (
            window_starts[run_starts]
            + np.diff(run_starts, append=len(window_starts))
            + window
            - 1
        )
        return cls(
            words,
            text_idx[run_starts],
            window_starts[run_starts],
            stop,
            minimiser[run_starts],
        )

    def packed(self, ids: np.ndarray, variants: np.ndarray) -> pa.RecordBatch:
        """Return each super-k-mer's span, with its space-joined words in the ``packed`` column."""
        sizes = self.stop - self.first
        starts = self.first - self.words.bounds[self.text]
        packed = pc.binary_join(
            to_list_array(
                self.words.strings().take(concat_ranges(self.first, sizes)), sizes
            ),
            " ",
        )
        return pa.record_batch(
            [ids[self.text], variants[self.text], starts, sizes, packed],
            [*_SPAN_DTYPES, "packed"],
        )


def _gram_ranks(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rank n-grams by hash, prioritizing those in which only the first word is marked.

    One in ``MINIMISER_WORDS`` words is marked, based on its hash. Prioritized n-grams cannot overlap, so minimisers
    are spaced further apart than under a random ordering, and fewer words are shuffled twice.
    """
    ranks = rolling_hashes(hashes, length) >> 1
    is_marked = hashes < 2**64 // MINIMISER_WORDS
    is_low_priority = ~is_marked[: len(ranks)]
    for shift in range(1, length):
        is_low_priority |= is_marked[shift : shift + len(ranks)]
    return ranks | is_low_priority.astype(np.uint64) << 63


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _plan_buckets(
    texts: DataFrame, window: int, bucket_bytes: int
) -> tuple[int, np.ndarray]:
    """Estimate the bucket count and the sorted skewed minimisers, each of which exceeds an eighth of a bucket."""
    bytes_per_sample = max(1, bucket_bytes // SAMPLES_PER_BUCKET)

    def sample_batch(ids: np.ndarray, batch: pa.Array) -> Columns:
        super_kmers = _SuperKmers.of(batch, window, np.empty(0, np.int64))
        sizes = (
            super_kmers.words.ends[super_kmers.stop - 1]
            - super_kmers.words.starts[super_kmers.first]
        )
        sample_keys = mix64(ids[super_kmers.text].view(np.uint64)) + (
            super_kmers.first - super_kmers.words.bounds[super_kmers.text]
        ).view(np.uint64)
        is_sampled = mix64(sample_keys) % np.uint64(bytes_per_sample) < sizes
        return super_kmers.minimiser[is_sampled], np.maximum(
            sizes[is_sampled], bytes_per_sample
        )

    samples = flat_map_texts(texts, sample_batch, "minimiser long, load long")
    loads = materialize(samples.groupBy("minimiser").agg(F.sum("load").alias("load")))
    skewed_minimisers = (
        loads.filter(col("load") > bucket_bytes / 8)
        .orderBy(desc("load"))
        .limit(MAX_SPLIT_MINIMISERS)
    )
    total_bytes = loads.agg(F.sum("load")).first()[0] or 0
    return total_bytes // bucket_bytes + 1, np.sort(
        skewed_minimisers.toArrow()["minimiser"].to_numpy()
    )


def _has_earlier_occurrence(
    group_ids: np.ndarray, sort_keys: list[np.ndarray]
) -> np.ndarray:
    """Return a mask of rows whose group contains a strictly earlier row when ordered by ``sort_keys``."""
    order = np.lexsort((*reversed(sort_keys), group_ids))
    earliest_idx = np.empty_like(order)
    earliest_idx[order] = order[run_start_indices(is_run_start(group_ids[order]))]
    return np.any([column != column[earliest_idx] for column in sort_keys], axis=0)


def _is_duplicate(kmers: pa.RecordBatch) -> np.ndarray:
    """Return a mask of super-k-mers that are exact duplicates of an earlier one."""
    group_ids = kmers["packed"].dictionary_encode().indices.to_numpy()
    is_duplicate = np.bincount(group_ids)[group_ids] > 1
    is_duplicate[is_duplicate] = _has_earlier_occurrence(
        group_ids[is_duplicate],
        [kmers[name].to_numpy()[is_duplicate] for name in _POSITION_SORT_KEYS],
    )
    return is_duplicate


def _pack_payloads(
    ids: np.ndarray, variants: np.ndarray, super_kmers: _SuperKmers, num_buckets: int
) -> Columns:
    """Serialize super-k-mers into one compressed payload per bucket.

    Duplicates within the batch are resolved map-side. They are shuffled without their text to an arbitrary
    bucket, so a frequent passage is sent to its own buckets only once per batch.
    """
    kmers = super_kmers.packed(ids, variants)
    is_duplicate = _is_duplicate(kmers)
    bucket_ids = (
        np.where(
            is_duplicate,
            kmers["id"].to_numpy() + super_kmers.first,
            super_kmers.minimiser,
        )
        % num_buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    data, offsets = strings_to_buffers(
        kmers["packed"].take(pa.array(order, mask=is_duplicate[order]))
    )
    metadata_columns = [
        kmers[name].to_numpy()[order].astype(dtype)
        for name, dtype in _SPAN_DTYPES.items()
    ]
    metadata_columns.append(np.diff(offsets).astype(np.int32))
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    compressor = zstandard.ZstdCompressor(level=3)
    payloads = []
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        # Numeric metadata and text compress better as separate frames.
        parts = (
            b"".join([column[start:end].tobytes() for column in metadata_columns]),
            data[offsets[start] : offsets[end]],
        )
        payloads.append(b"".join(map(compressor.compress, parts)))
    return nonempty_buckets, counts, payloads


def _unpack_payloads(payload_batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize payloads into super-k-mers. ``packed`` is empty for duplicates resolved map-side."""
    decompressor = zstandard.ZstdDecompressor()
    dtypes = [np.dtype(dtype) for dtype in (*_SPAN_DTYPES.values(), np.int32)]
    byte_ranges = list(
        pairwise(sizes_to_offsets([dtype.itemsize for dtype in dtypes]).tolist())
    )
    metadata_columns, data = [[] for _ in dtypes], []
    for count, payload in zip(
        payload_batch["count"].to_pylist(), payload_batch["payload"].to_pylist()
    ):
        frame_decoder = decompressor.decompressobj()
        metadata_bytes = frame_decoder.decompress(payload)
        data.append(decompressor.decompress(frame_decoder.unused_data))
        for column, (start, end) in zip(metadata_columns, byte_ranges):
            column.append(metadata_bytes[count * start : count * end])
    *span_columns, lengths = (
        np.frombuffer(b"".join(column), dtype)
        for column, dtype in zip(metadata_columns, dtypes)
    )
    return pa.record_batch(
        [
            *span_columns,
            strings_from_buffers(b"".join(data), sizes_to_offsets(lengths)),
        ],
        [*_SPAN_DTYPES, "packed"],
    )


def _bucket_spans(
    payload_batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans. Duplicates are emitted on arrival, so only distinct super-k-mers are buffered."""
    distinct_batches = []
    for batch in payload_batches:
        kmers = pa.concat_batches([*distinct_batches, _unpack_payloads(batch)])
        is_duplicate = _is_duplicate(kmers) | (
            pc.binary_length(kmers["packed"]).to_numpy() == 0
        )
        yield kmers.filter(is_duplicate)
        distinct_batches = [kmers.filter(~is_duplicate)]
    yield from (_repeated_windows(kmers, window) for kmers in distinct_batches)


def _repeated_windows(kmers: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of duplicate windows, excluding each first occurrence.

    Windows are sorted by hash to find candidates, which are then sorted by text and position.
    """
    words = Words.split(kmers["packed"])
    kmer_idx, position, hashes = words.ngrams(window)
    order = np.argsort(hashes)
    is_unique = is_run_start(hashes[order])
    is_unique[:-1] &= is_unique[1:].copy()
    candidate_idx = np.sort(order[~is_unique])
    kmer_idx, position = kmer_idx[candidate_idx], position[candidate_idx]

    window_starts = words.bounds[kmer_idx] + position
    byte_ranges = zip(
        words.starts[window_starts].tolist(),
        words.ends[window_starts + window - 1].tolist(),
    )
    group_ids = pc.rank(
        pa.array([words.data[start:end] for start, end in byte_ranges], pa.binary()),
        tiebreaker="dense",
    )
    ids, variants, starts = (
        kmers[name].to_numpy()[kmer_idx] for name in _POSITION_SORT_KEYS
    )
    sort_keys = [ids, variants, starts + position]
    is_duplicate = _has_earlier_occurrence(group_ids.to_numpy(), sort_keys)
    ids, variants, starts = (column[is_duplicate] for column in sort_keys)

    run_starts = np.flatnonzero(
        is_run_start(ids, variants, starts - np.arange(len(starts)))
    )
    lengths = np.diff(run_starts, append=len(starts)) + window - 1
    return pa.record_batch(
        [ids[run_starts], variants[run_starts], starts[run_starts], lengths],
        list(_SPAN_DTYPES),
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Return each text with its spans removed, its original word count and the number of words removed."""
    words = Words.split(texts)
    text_idx = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    span_starts = words.bounds[text_idx] + flat_spans.field("start").to_numpy()
    span_ends = span_starts + flat_spans.field("length").to_numpy()
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=len(words.starts) + 1)
        for boundaries in (span_starts, span_ends)
    )
    removed_idx = np.flatnonzero(np.cumsum(start_counts - end_counts))
    parent_text_idx = np.searchsorted(words.bounds, removed_idx, side="right") - 1
    next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    lengths = (
        np.minimum(next_word_starts, words.offsets[parent_text_idx + 1])
        - words.starts[removed_idx]
    )
    cumulative_removed = np.searchsorted(removed_idx, words.bounds)
    data = np.delete(
        np.frombuffer(words.data, np.uint8),
        concat_ranges(words.starts[removed_idx], lengths),
    )
    cleaned_texts = strings_from_buffers(
        data, words.offsets - sizes_to_offsets(lengths)[cumulative_removed]
    )
    return (
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        words.counts,
        np.diff(cumulative_removed),
    )
