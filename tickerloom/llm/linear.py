"""Logistic regression on hashed text features, trained with follow-the-regularised-leader (FTRL) updates."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickerloom.llm.batches import Columns, slice_by_text_bytes, with_text_results

FEATURE_BITS = 20
# Index of the bias weight, stored after the hashed feature weights.
BIAS = 1 << FEATURE_BITS
_FEATURE_MASK = BIAS - 1


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors of ``count`` texts in COO format: ``values[i]`` is at ``(rows[i], features[i])``."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, count: int, *occurrences: tuple[np.ndarray, np.ndarray]) -> SparseRows:
        """Build L2-normalised rows of feature counts from the row index and hash of each occurrence."""
        keys = [
            (rows << FEATURE_BITS) | (hashes.view(np.int64) & _FEATURE_MASK)
            for rows, hashes in occurrences
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> FEATURE_BITS
        return cls(
            count,
            rows,
            keys & _FEATURE_MASK,
            counts / np.sqrt(np.bincount(rows, counts * counts))[rows],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the weights, plus the bias."""
        return weights[BIAS] + np.bincount(
            self.rows, weights[self.features] * self.values, self.count
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's feature indices and values, with the bias appended as an extra feature."""
        row_offsets = np.searchsorted(self.rows, np.arange(1, self.count))
        for features, values in zip(
            np.split(self.features, row_offsets), np.split(self.values, row_offsets)
        ):
            yield np.append(features, BIAS).astype(np.int32), np.append(
                values, 1
            ).astype(np.float32)


Featurizer = Callable[[pa.Array], SparseRows]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).

    ``alpha`` and ``beta`` control the per-feature learning rate. Examples are partitioned into shards of about
    ``shard_rows`` rows. Each shard is trained for enough epochs to reach ``steps`` updates, and the weights are
    then averaged across shards.
    """

    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.05
    l2: float = 0.05
    shard_rows: int = 1500
    steps: int = 4000

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
    ) -> np.ndarray:
        """Train on one shard, one example at a time, and return the weights."""
        grad_sums = np.zeros(BIAS + 1)
        squared_grad_sums = np.zeros(BIAS + 1)
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(self.steps / len(examples))):
            for index in rng.permutation(len(examples)):
                features, values = examples[index]
                old_squared = squared_grad_sums[features]
                weights = self._weights(grad_sums[features], old_squared)
                gradient = (sigmoid(weights @ values) - labels[index]) * values
                squared_grad_sums[features] = new_squared = (
                    old_squared + gradient * gradient
                )
                grad_sums[features] += (
                    gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.alpha
                    * weights
                )
        return self._weights(grad_sums, squared_grad_sums)

    def _weights(
        self, grad_sums: np.ndarray, squared_grad_sums: np.ndarray
    ) -> np.ndarray:
        """Compute the FTRL weights in closed form. The L1 penalty zeroes features whose gradients nearly cancel."""
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LogisticModel:
    """A fixed-size (8 MB) weight vector and the featurizer it was trained with."""

    featurize: Featurizer
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        num_examples: int,
        featurize: Featurizer,
        optimizer: Ftrl,
    ) -> LogisticModel:
        """Train on about ``num_examples`` rows of ``text`` and ``label`` (0 or 1). With no rows, all scores are 0.5.

        The result doesn't depend on how the rows are ordered or partitioned.
        """

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
            texts = shard["text"].combine_chunks()
            rows = [
                row
                for text_slice in slice_by_text_bytes(texts)
                for row in featurize(texts[text_slice])
            ]
            weights = optimizer.fit(rows, shard["label"].to_numpy())
            active_features = np.append(np.flatnonzero(weights[:BIAS]), BIAS)
            return pa.table(
                {
                    "feature": active_features,
                    "weight": weights[active_features] * len(rows),
                    "rows": (active_features == BIAS) * len(rows),
                }
            )

        shard_id = pmod(
            xxhash64(*examples.columns),
            lit(max(1, round(num_examples / optimizer.shard_rows))),
        )
        feature_totals = (
            examples.select(shard_id.alias("shard"), "text", "label")
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature long, weight double, rows long")
            .groupBy("feature")
            .sum("weight", "rows")
        )
        features, weights, row_counts = (
            column.to_numpy() for column in feature_totals.toArrow().columns
        )
        return cls(
            featurize,
            np.bincount(features, weights, BIAS + 1) / max(1, row_counts.sum()),
        )

    def with_scores(self, df: DataFrame, text_column: str | Column) -> DataFrame:
        """Add ``score``, the probability of label 1. A text without features is scored from the bias alone."""
        featurize = self.featurize
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> Columns:
            return (sigmoid(featurize(texts).dot(broadcast_weights.value)),)

        return with_text_results(df, score_batch, "score double", text_column)
