"""Tests for the command-line interface."""

import pytest

from tests.building import at
from tickerloom.cli import COMMANDS, build_parser, main
from tickerloom.sources.tables import (
    FORUM_POSTS,
    LABELED_SENTENCES,
    LISTED_SYMBOLS,
    PRICE_BARS,
)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"tickerloom {command}" in capsys.readouterr().out
    )


def test_parser_converts_types_and_omits_unset_options():
    required_args = ["--posts", "p", "--registry", "r", "--topic", "t"]
    options = build_parser().parse_args(
        ["produce", *required_args, "--forums", "a", "b", "--limit", "3"]
    )
    assert (options.forums, options.limit) == (
        ["a", "b"],
        3,
    ) and "time_filter" not in options
    required_args = [
        "--topic",
        "t",
        "--listing",
        "l",
        "--sentiment",
        "w",
        "--store",
        "s",
    ]
    assert build_parser().parse_args(
        ["posts-increment", *required_args, "--until", "2024-07-01"]
    ).until == at("2024-07-01")


def test_report_command_writes_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "report",
            "--name",
            "schema_latest_version",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_merge_commands_print_results(odd_dir, store, capsys):
    main(
        [
            "merge-posts",
            "--posts",
            FORUM_POSTS.location(odd_dir),
            "--store",
            store.location,
        ]
    )
    assert "inserted" in capsys.readouterr().out
    for show, expect_output in (("0", False), ("5", True)):
        main(
            [
                "merge-bars",
                "--bars",
                PRICE_BARS.location(odd_dir),
                "--store",
                store.location,
                "--show",
                show,
            ]
        )
        assert ("confirmed" in capsys.readouterr().out) == expect_output


def test_backfill_scores_posts_with_trained_model(odd_dir, store, tmp_path):
    main(
        [
            "train-sentiment",
            "--sentences",
            LABELED_SENTENCES.location(odd_dir),
            "--output",
            str(tmp_path),
        ]
    )
    input_args = [
        "--posts",
        FORUM_POSTS.location(odd_dir),
        "--listing",
        LISTED_SYMBOLS.location(odd_dir),
    ]
    main(
        [
            "posts-backfill",
            *input_args,
            "--sentiment",
            f"model:{tmp_path}/model",
            "--store",
            store.location,
        ]
    )
    assert store.read_posts().select("title_score").distinct().count() > 20
