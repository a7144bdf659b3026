"""Shard assignment with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and the shards claim their
next free slot in round-robin order. Slot counts differ by at most one across shards, and adding or removing a shard
remaps few slots other than its own. See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer"
(2016).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

from tickerloom.llm.batches import left_join_results

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so its size is capped.
MAX_SLOTS = 2_000_003


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. Use at least 100 slots per shard to balance shards to within 1%."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}.")
    if not 0 < len(shards) <= slots:
        raise ValueError("There must be at least one shard, and a slot for each.")
    table = [None] * slots
    round_robin = cycle([(shard, _preferences(shard, slots)) for shard in shards])
    for shard, preferences in islice(round_robin, slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return the slots in the shard's preference order. The slot count is prime, so any step size visits them all."""
    step, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), slots
    )
    step = step % (slots - 1) + 1
    return ((offset + rank * step) % slots for rank in range(slots))


def assign_shards(
    rows: DataFrame,
    shards: Iterable[int],
    key_column: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard`` without a shuffle. Equal keys, including nulls, map to the same shard."""
    shard_by_slot = split(
        lit(" ".join(map(str, build_lookup_table(shards, slots)))), " "
    ).cast("array<int>")
    lookup_table = rows.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("id", "shard")
    )
    rows_with_slot = rows.withColumn(
        "slot", pmod(xxhash64(key_column), lit(slots)).cast("int")
    )
    return left_join_results(rows_with_slot, "slot", broadcast(lookup_table))


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back.

    The rebalance hint splits a large shard across as many tasks and files as its size requires.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(location)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(location)
