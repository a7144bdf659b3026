"""Tests for keyed table upserts, write failures and compaction."""

from pathlib import Path
from random import Random

import pytest

from tickerloom.sources import keyed_table
from tickerloom.sources.keyed_table import partition_by_bucket

SCHEMA = "name string, seen int, value string"


def _make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def _read_sorted_rows(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


@pytest.fixture
def table(store):
    return store.table("things", ["name"], SCHEMA, version=["seen"])


def test_upsert_keeps_highest_version_in_any_order_and_overwrites_with_nulls(
    spark, table
):
    table.upsert(_make_df(spark, ("a", 2, "new"), ("b", 1, "old"), ("c", 1, "first")))
    table.upsert(_make_df(spark, ("a", 1, "old"), ("b", 2, None), ("c", 1, "second")))
    assert _read_sorted_rows(table) == [
        ("a", 2, "new"),
        ("b", 2, None),
        ("c", 1, "second"),
    ]
    assert _read_sorted_rows(
        table, only=_make_df(spark, ("b", 0, "")).select("name")
    ) == [("b", 2, None)]


def test_insert_writes_only_new_keys(spark, table):
    table.insert(_make_df(spark, ("a", 1, "first")))
    assert (
        table.insert(_make_df(spark, ("a", 2, "again"), ("b", 1, "new"))).count() == 1
    )
    assert _read_sorted_rows(table) == [("a", 1, "first"), ("b", 1, "new")]


def test_create_stores_key_metadata_and_preserves_existing_rows(spark, store, table):
    assert not table.exists() and _read_sorted_rows(table) == []
    table.create()
    stored_schema = store.table("things", ["name"]).read().schema
    assert [field.metadata["key"] for field in stored_schema] == [True, False, False]
    assert table.exists() and not table.has_data()
    table.upsert(_make_df(spark, ("a", 1, "x")))
    table.create()
    assert _read_sorted_rows(table) == [("a", 1, "x")]


def test_read_raises_for_missing_table_without_schema(store):
    with pytest.raises(FileNotFoundError):
        store.table("nothing", ["name"]).read()


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.upsert(_make_df(spark, ("a", 1, "kept")))
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "string(id) AS name",
        "9 AS seen",
        "IF(id = 3, raise_error('made-up failure'), 'lost') AS value",
    )
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(failing_df)
    table.upsert(_make_df(spark, ("b", 1, "later")))
    assert _read_sorted_rows(table) == [("a", 1, "kept"), ("b", 1, "later")]


def test_read_ignores_commits_without_success_marker(spark, table):
    table.upsert(_make_df(spark, ("a", 1, "kept")))
    writer = _make_df(spark, ("a", 2, "half written")).write
    no_marker_writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(f"{table.location}/commit-00000002-from-00000002")
    assert _read_sorted_rows(table) == [("a", 1, "kept")]


def test_replace_preserves_open_snapshots_and_superseded_files(spark, table):
    table.upsert(_make_df(spark, ("a", 5, "x")))
    snapshot_df = table.read()
    table.replace(_make_df(spark, ("b", 1, "y")))
    assert _read_sorted_rows(table) == [("b", 1, "y")]
    assert [tuple(row) for row in snapshot_df.collect()] == [("a", 5, "x")]
    assert [Path(commit_dir).exists() for commit_dir in table.superseded()] == [True]


@pytest.mark.parametrize("first_load", [3, 5000])
def test_compaction_limits_commit_directories_across_upserts(
    spark, table, monkeypatch, first_load
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS", 2)
    rng, expected = Random(3), {}
    for step, names in enumerate(
        [range(first_load), *(rng.sample(range(6), 3) for _ in range(5))]
    ):
        batch = [(str(name), rng.randint(0, 3), f"step {step}") for name in names]
        table.upsert(_make_df(spark, *batch))
        expected |= {
            row[0]: row for row in batch if row[1] >= expected.get(row[0], row)[1]
        }
    assert _read_sorted_rows(table) == sorted(expected.values())
    commit_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(commit_dirs) <= 2
    assert ("commit-00000001-from-00000001" in commit_dirs) == (first_load == 5000)
    table.compact()
    assert _read_sorted_rows(table) == sorted(expected.values())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_key_lookup_prunes_other_partitions(spark, store):
    table = store.table(
        "parted", ["id"], "id bigint", partition=partition_by_bucket("id")
    )
    table.upsert(spark.range(0))
    table.upsert(spark.range(500))
    table.upsert(spark.range(250, 750))
    assert table.read().count() == 750
    key_bucket = spark.range(300, 301).selectExpr(partition_by_bucket("id")).first()[0]
    other_files = [
        path
        for path in Path(table.location).glob("*/*/*.parquet")
        if path.parent.name != f"_part={key_bucket}"
    ]
    for path in other_files:
        path.write_bytes(b"made-up damage")
    assert len(other_files) == 30
    assert [row.id for row in table.read(only=spark.range(300, 301)).collect()] == [300]


def test_time_travel_works_after_compaction(spark, store):
    table = store.table("numbers", ["id"], "id bigint")
    commits = [table.last_commit()]
    for count in (2, 5):
        table.upsert(spark.range(count))
        commits.append(table.last_commit())
    table.compact()
    assert [table.read(as_of=commit).count() for commit in commits] == [0, 2, 5]


def test_key_lookup_pushes_down_key_range(spark, store):
    table = store.table("numbers", ["id"], "id bigint")
    table.upsert(spark.range(100))
    filtered_df = table.read(
        only=spark.sql("VALUES (40L), (NULL), (43L) AS wanted (id)")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,40)" in plan and "LessThanOrEqual(id,43)" in plan
    assert sorted(row.id for row in filtered_df.collect()) == [40, 43]
    assert table.read(only=spark.range(0)).isEmpty()
