"""Exponential smoothing, the only part of the indicators that Spark window functions cannot express.

Spark sorts the rows and numbers them within each series. These helpers then smooth all series of an
Arrow batch at once: ``position`` is a row's zero-based index in its series, and NaN represents null.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Computes one column, given a function that looks up other columns by name.
Smoother = Callable[[Callable[[str], np.ndarray]], np.ndarray]


def decayed_sums(values: np.ndarray, position: np.ndarray, decay: float) -> np.ndarray:
    """Compute ``sum[i] = values[i] + decay * sum[i - 1]`` per series with a stride-doubling prefix scan."""
    sums = values.astype(np.float64)
    stride, max_position = 1, position.max(initial=0)
    while stride <= max_position:
        sums[stride:] += np.where(
            position[stride:] >= stride, decay**stride * sums[:-stride], 0.0
        )
        stride *= 2
    return sums


def exponential_average(
    values: np.ndarray, position: np.ndarray, length: int
) -> np.ndarray:
    """Compute an EMA with alpha = 2 / (length + 1), seeded with the simple mean of the first ``length`` values."""
    alpha = 2 / (length + 1)
    rows_since_seed = position - (length - 1)
    inputs = alpha * values
    seed_indices = np.flatnonzero(rows_since_seed == 0)
    inputs[seed_indices] = values[seed_indices[:, None] - np.arange(length)].mean(
        axis=1
    )
    return np.where(
        rows_since_seed >= 0, decayed_sums(inputs, rows_since_seed, 1 - alpha), np.nan
    )


def wilder_average(
    changes: np.ndarray, position: np.ndarray, length: int
) -> np.ndarray:
    """Compute the exponentially weighted mean (alpha = 1 / length) from row 1 on; NaN before ``length`` changes."""
    decay = 1 - 1 / length
    total_weight = np.where(position >= length, length * (1 - decay**position), np.nan)
    return decayed_sums(changes, position - 1, decay) / total_weight


def append_smoothed(
    batches: Iterator[pa.RecordBatch], smoothers: Mapping[str, Smoother]
) -> Iterator[pa.RecordBatch]:
    """Append one column per smoother, in order, so that later smoothers can read earlier results."""
    for table in _rebatch_by_series(batches):
        for name, smoother in smoothers.items():
            with np.errstate(all="ignore"):
                values = smoother(lambda column, table=table: table[column].to_numpy())
            table = table.append_column(
                name, pa.array(values, mask=~np.isfinite(values))
            )
        yield from table.to_batches()


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign batches so that no series is split. Memory is bounded by one batch plus one series."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(starts):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, starts[-1])]
            ).combine_chunks()
            buffered, batch = [], batch.slice(starts[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
