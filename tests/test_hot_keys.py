"""Tests that operators splitting hot keys across partitions match their unsplit equivalents."""

from datetime import date
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from tests.building import make_bar_row, make_dataframe
from tests.comparing import assert_same_rows
from tickerloom.operators.keyed import (
    assign_range_slices,
    with_preceding_max,
    with_sums_before,
)
from tickerloom.operators.returns import with_forward_returns
from tickerloom.operators.skew import salted_join
from tickerloom.operators.versions import VersionHistoryBuilder
from tickerloom.sources.tables import FORUM_POSTS, PRICE_BARS


@pytest.fixture
def crowded(cluster_like):
    rng = Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z"]), index, rng.randint(-50, index))
        for index in range(1500)
    ]
    return rows, cluster_like.createDataFrame(rows, "name string, place int, value int")


def test_hot_key_is_split_into_balanced_slices(crowded):
    _, skewed_df = crowded
    slice_sizes = [
        row["count"]
        for row in assign_range_slices(skewed_df, ["name", "place"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(slice_sizes) == 8 and max(slice_sizes) < 2 * min(slice_sizes)


@pytest.mark.parametrize("key", [["name"], []])
def test_running_sum_and_maximum(crowded, key):
    rows, skewed_df = crowded
    summed_df = with_sums_before(skewed_df, key, ["place"], total=col("value"))
    result = (
        with_preceding_max(summed_df, key, ["place"], peak=col("value"))
        .orderBy("place")
        .collect()
    )
    for name in {row[0] if key else None for row in rows}:
        values = [row[2] for row in rows if name in (None, row[0])]
        assert [row.total for row in result if name in (None, row.name)] == [
            0,
            *accumulate(values[:-1]),
        ]
        assert [row.peak for row in result if name in (None, row.name)] == [
            None,
            *accumulate(values[:-1], max),
        ]


@pytest.mark.parametrize("max_rows_per_task", [0, 100])
def test_sliced_version_history_matches_unsliced(
    cluster_like, odd_dir, max_rows_per_task
):
    fetches_df = FORUM_POSTS.load(cluster_like, odd_dir)
    columns = {
        "key": ["id"],
        "order": ["fetched_at"],
        "tracked": ["title", "author"],
        "last": ["score"],
    }
    sliced_history_df = VersionHistoryBuilder(
        **columns, max_rows_per_task=max_rows_per_task
    )(fetches_df)
    assert_same_rows(
        sliced_history_df.toArrow(),
        VersionHistoryBuilder(**columns)(fetches_df).toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(cluster_like, crowded, how):
    skewed_df = crowded[1].union(
        cluster_like.createDataFrame([(None, 0, 0)], crowded[1].schema)
    )
    lookup_df = cluster_like.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "name string, mark int"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["name"], ["place"], how)
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "name", how).toArrow()
    )


def test_forward_returns_balances_partitions_with_hot_ticker_and_date(cluster_like):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mentions_df = session.range(8000).selectExpr(
        "IF(id % 2 = 0, 'QV', string(id)) AS ticker",
        "id",
        "TIMESTAMP '2024-03-05 12:00:00Z' AS created_utc",
    )
    joined_df = with_forward_returns(
        mentions_df,
        make_dataframe(
            session, PRICE_BARS, [make_bar_row("QV", date(2024, 3, 4), 5.0)]
        ),
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("entry_close"))
        .collect()
    )
    assert (
        sum(row[2] for row in partition_counts) == 4000
        and max(row[1] for row in partition_counts) < 1700
    )
