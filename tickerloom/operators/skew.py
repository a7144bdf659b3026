"""Salted joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickerloom.runtime import get_shuffle_partitions

# A skewed key gets one salt per this many rows, so replicating the right side adds little to the shuffle.
ROWS_PER_SALT = 64
# At most N keys are salted per shuffle task, so any key beyond the limit holds at most 1/N of an average task's rows.
SALTED_KEYS_PER_TASK = 8


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``left.join(right, join_keys, how)`` with salting, for inner or left joins skewed only on the left side.

    Left rows with a skewed key are salted by a hash of ``salt_cols``, and matching right rows are replicated
    for each salt. Only the skewed keys are broadcast; their number is bounded by the shuffle partition count.
    Finding them takes a pass over ``left``, unless ``counts`` already provides every key with its ``count``.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    counts = left.groupBy(*join_keys).count() if counts is None else counts
    skewed_keys = broadcast(
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *join_keys)
        .limit(SALTED_KEYS_PER_TASK * num_partitions)
        .select(
            *join_keys,
            least(ceil(col("count") / ROWS_PER_SALT), lit(4 * num_partitions)).alias(
                "_salts"
            ),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_left = left.join(skewed_keys, list(join_keys), "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), num_salts)
    )
    replicated_right = right.join(skewed_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_left.drop("_salts")
        .join(replicated_right.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
