"""Tests for the shard lookup table and shard assignment."""

from collections import Counter

import pytest

from tests.building import collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tickerloom.llm import sharding
from tickerloom.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_lookup_table_fills_slots_round_robin_by_preference(monkeypatch):
    preferences = {0: [1, 3, 0, 2, 4], 1: [1, 4, 2, 0, 3], 2: [4, 3, 2, 1, 0]}
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_lookup_table([2, 0, 1], 5) == [0, 0, 1, 2, 1]


def test_lookup_table_is_balanced_and_shard_removal_remaps_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(17 != old != new for old, new in zip(before, after)) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), (range(8), 7), ([1], 49), ([1], 1), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_and_writes_rows_intact(
    cluster_like, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 10),
        (None, "a"),
        (None, "b"),
        (1, ""),
        (70, "long " * 200_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(cluster_like, rows)), range(4), slots=101
    )
    stored = collect_dicts(write_shards(sharded_df, str(tmp_path / "shards")))
    lookup_table = build_lookup_table(range(4), 101)
    assert Counter((row["doc_id"], row["text"]) for row in stored) == Counter(rows)
    assert all(
        row["shard"] == lookup_table[row["slot"]] for row in stored
    ) and preserves_conflicting_columns(stored)
    assert len({(row["doc_id"], row["shard"]) for row in stored}) == len(dict(rows))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4


def test_shard_assignment_uses_broadcast_join_without_shuffle_or_python_udf(
    cluster_like, capsys
):
    assign_shards(cluster_like.range(10), range(3), "id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(operator in plan for operator in (" Exchange", "Python", "RDD"))


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(documents(spark, []), range(3)), str(tmp_path / "shards")
        ).count()
        == 0
    )
