"""A document quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tickerloom.llm.arrays import rolling_hashes
from tickerloom.llm.batches import select_id_and_text
from tickerloom.llm.linear import Ftrl, LogisticModel, SparseRows
from tickerloom.llm.words import ISOLATE_PUNCTUATION, Words
from tickerloom.runtime import broadcast_if_small, materialize

NGRAM_LENGTHS = (1, 2)
# N-grams that start and end with the same word share one feature per length, so repetition is learned for any word.
REPEATED_NGRAM_LENGTHS = (2, 3)


def word_ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed unigram, bigram and word repetition features.

    Case is preserved and a run of punctuation counts as a word, since both can signal low-quality text.
    """
    words = Words.split(texts, ISOLATE_PUNCTUATION)
    hashes, occurrences = words.hashes(), []
    for length in NGRAM_LENGTHS:
        text_ids, starts = words.runs(length)
        occurrences.append((text_ids, rolling_hashes(hashes, length)[starts]))
    for length in REPEATED_NGRAM_LENGTHS:
        text_ids, starts = words.runs(length)
        repetition_text_ids = text_ids[hashes[starts] == hashes[starts + length - 1]]
        occurrences.append(
            (repetition_text_ids, np.full(len(repetition_text_ids), length))
        )
    return SparseRows.of(len(texts), *occurrences)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    optimizer: Ftrl = Ftrl(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LogisticModel:
    """Train on the full texts of at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` holds the id and the label, 0 or 1. Other label values, nulls and labels with no matching document
    are ignored; duplicate labels count once.
    """
    label_rows = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    sample = (
        label_rows.filter("label IN (0, 1)")
        .distinct()
        .orderBy(xxhash64("id"), "label")
        .limit(max_examples)
    )
    sample_size = (sample := materialize(sample)).count()
    examples = select_id_and_text(documents, id_column, text_column).join(
        broadcast_if_small(sample, sample_size), "id"
    )
    return LogisticModel.train(examples, sample_size, word_ngram_features, optimizer)


def score_quality(
    documents: DataFrame,
    model: LogisticModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``). Null and empty texts score the same."""
    return model.with_scores(documents, text_column).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
