"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from tickerloom.operators.bars import price_history
from tickerloom.operators.mentions import extract_latest_mentions
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.queries.catalog import reports
from tickerloom.runtime import get_shared_folder
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS, PRICE_BARS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name_or_df):
        (
            reports()[name_or_df](spark, sample_dir)
            if isinstance(name_or_df, str)
            else name_or_df
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def _find_plan_nodes(plan, name_pattern):
    """Return the descriptions of the plan nodes whose name matches the regex."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


def test_mentions_prune_columns_and_do_not_shuffle_text(plan_of):
    plan = plan_of("post_mentions")
    assert (
        "struct<id:string,fetched_at:timestamp,title:string,selftext:string,created_utc:timestamp>"
        in plan
    )
    assert _find_plan_nodes(plan, "Exchange") and not any(
        "selftext" in node for node in _find_plan_nodes(plan, "Exchange")
    )
    assert any("Partial" in node for node in _find_plan_nodes(plan, "WindowGroupLimit"))


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "join"),
    [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")],
)
def test_dictionary_is_broadcast_only_within_size_threshold(
    cluster_like, sample_dir, plan_of, max_broadcast_bytes, join
):
    dictionary = SymbolDictionary.from_listing(
        LISTED_SYMBOLS.load(cluster_like, sample_dir), max_broadcast_bytes
    )
    assert _find_plan_nodes(
        plan_of(
            extract_latest_mentions(
                FORUM_POSTS.load(cluster_like, sample_dir), dictionary
            )
        ),
        join,
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("topic_decode", 0, 1),
        ("post_sentiment", 1, 0),
        ("profile_normalize", 1, 0),
        ("business_day_fill", 2, 0),
        ("bollinger_bands", 2, 0),
        ("indicators_all", 2, 1),
    ],
)
def test_shuffle_and_python_operator_counts(plan_of, name, shuffles, python_steps):
    plan = plan_of(name)
    assert len(_find_plan_nodes(plan, "Exchange")) == shuffles
    assert len(_find_plan_nodes(plan, r"\w*(?:Python|Arrow|Pandas)")) == python_steps


def test_profile_json_is_parsed_once(plan_of):
    assert plan_of("profile_normalize").count("parseJson") == 1


def test_period_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(date," in plan_of(
        price_history(PRICE_BARS.load(spark, sample_dir), "1y")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session)
