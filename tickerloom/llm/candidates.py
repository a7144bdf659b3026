"""Group hash buckets into small candidate sets for exact comparison, without materializing pairs.

A bucket's pivot is its minimum id, and a pivot's star is the union of its buckets. Any two rows that share
a bucket share a star. Similar rows share many buckets but few stars, so their contents are shuffled and compared
only a few times. A large star is split into blocks, and a tile is a pair of blocks compared in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickerloom.operators.skew import salted_join
from tickerloom.runtime import materialize


def build_candidate_stars(memberships: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and member ``id``, with its ``load``, its ``block`` and the star's ``blocks``.

    ``memberships`` has ``bucket``, ``id`` and ``load`` (the fraction of a block that the row fills) and is scanned
    twice. A pivot is a member of its own star. Rows that share no bucket with another row are dropped.
    """
    buckets = memberships.groupBy("bucket").agg(
        F.min("id").alias("pivot"), count("*").alias("count")
    )
    buckets = materialize(buckets.filter("count > 1"))
    members = salted_join(
        memberships, buckets.drop("count"), ["bucket"], ["id"], counts=buckets
    )
    members = materialize(
        members.groupBy("pivot", "id").agg(F.max("load").alias("load"))
    )
    star_sizes = members.groupBy("pivot").agg(
        ceil(F.sum("load")).alias("blocks"), count("*").alias("count")
    )
    star_sizes = materialize(star_sizes)
    joined = salted_join(
        members, star_sizes.drop("count"), ["pivot"], ["id"], counts=star_sizes
    )
    return materialize(joined.withColumn("block", _hash_to_block(col("blocks"))))


def flag_minority_members(members: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple groups. Rows in the same ``group`` need no comparison.

    Adds ``stray``, which flags members outside the star's largest group, and ``stray_blocks``, their block count.
    """
    group_sizes = members.groupBy("pivot", "group").agg(
        F.sum("load").alias("load"), count("*").alias("count")
    )
    mixed_stars = materialize(
        group_sizes.groupBy("pivot")
        .agg(
            max_by("group", "load").alias("main"),
            ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
            F.sum("count").alias("count"),
        )
        .filter("stray_blocks > 0")
    )
    joined = salted_join(
        members.drop("stray_blocks"),
        mixed_stars.drop("count"),
        ["pivot"],
        ["id"],
        counts=mixed_stars,
    )
    return joined.withColumn("stray", ~col("group").eqNullSafe(col("main"))).drop(
        "main"
    )


def stray_tiles(members: DataFrame) -> DataFrame:
    """Replicate flagged members to tiles (``low``, ``high``) that pair each minority member with the rest of its star.

    Minority members occupy the first blocks, and the largest group's blocks are never paired with each other.
    The cost of a star is therefore bounded by its member count times its number of minority blocks.
    """
    is_minority = col("stray")
    minority_blocks = col("stray_blocks")
    block = when(is_minority, _hash_to_block(minority_blocks)).otherwise(
        minority_blocks + col("block")
    )
    num_partners = minority_blocks + when(is_minority, col("blocks")).otherwise(0)
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks)


def min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component, given a small symmetric adjacency matrix."""
    labels = ids
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=np.iinfo(ids.dtype).max
        )
        if (new_labels >= labels).all():
            return labels
        labels = np.minimum(labels, new_labels)
