"""Tests for parsing raw quote service replies. All replies, including the malformed ones, are synthetic."""

import json

import pytest

from tests.building import at, make_dataframe, collect_dicts
from tickerloom.operators.bars import BAR_VALUE_COLUMNS
from tickerloom.operators.quote_replies import (
    validate_replies,
    extract_latest_bars,
    summarize_reply_outcomes,
)
from tickerloom.sources.tables import QUOTE_REPLIES

DAY_SECONDS = 86_400


def body(timestamps, prices, **overrides):
    return json.dumps(
        {
            "symbol": "QV",
            "time": timestamps,
            **dict.fromkeys(BAR_VALUE_COLUMNS, prices),
            **overrides,
        }
    )


# (HTTP status, body, expected problem), in request order.
REPLIES = [
    (200, body([0, DAY_SECONDS, 2 * DAY_SECONDS], [1, 2, 3]), None),
    (
        200,
        body(
            [
                3 * DAY_SECONDS + 5,
                3 * DAY_SECONDS,
                2 * DAY_SECONDS,
                None,
                DAY_SECONDS,
                DAY_SECONDS,
            ],
            [4, 9, "n/a", 9, 9, 2.5],
        ),
        None,
    ),
    (200, body([0, DAY_SECONDS], [9, 9], volume=[9]), "ragged"),
    (200, body([0], [9], low=None), "ragged"),
    (200, body([], []), "no_bars"),
    (200, body([0], [9])[:-1], "malformed"),
    (200, "", "malformed"),
    (None, None, "timeout"),
    (429, body([0], [9]), "http_429"),
]


@pytest.fixture
def replies(cluster_like):
    rows = [
        {
            "request_id": -n,
            "ticker": "QV",
            "requested_at": at(f"2024-01-0{n}"),
            "status": status,
            "body": payload,
        }
        for n, (status, payload, _) in enumerate(REPLIES, 1)
    ]
    return make_dataframe(cluster_like, QUOTE_REPLIES, rows)


def test_validation_classifies_each_invalid_reply(replies):
    problems = [
        row.problem
        for row in validate_replies(replies).orderBy("requested_at").collect()
    ]
    assert problems == [problem for *_, problem in REPLIES]


def test_uses_latest_valid_reply_per_date(replies):
    bars = collect_dicts(extract_latest_bars(replies.union(replies)).orderBy("date"))
    actual = [(row["date"].day, row["close"], row["fetched_at"].day) for row in bars]
    assert actual == [(1, 1, 1), (2, 2.5, 2), (3, None, 2), (4, 4, 2)]


def test_duplicate_rows_count_as_one_request(replies):
    (outcome,) = collect_dicts(summarize_reply_outcomes(replies.union(replies)))
    assert list(outcome.values()) == ["QV", 9, 7, 1, at("2024-01-02"), "http_429"]
