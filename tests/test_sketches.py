"""Tests that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tickerloom.operators.sketches import (
    author_reach,
    find_heavy_hitters,
    build_monthly_author_sketches,
    estimate_score_quantiles,
)
from tickerloom.queries import inputs
from tickerloom.queries.attention import approx_ticker_reach


@pytest.fixture(params=["odd", "large"])
def mentions(request, spark, odd_dir):
    """Return mentions as Spark and pandas DataFrames. The large dataset exceeds every sketch's capacity."""
    if request.param == "odd":
        df = inputs.mentions(spark, odd_dir).select(
            "ticker", "author", "score", "created_utc"
        )
    else:
        df = spark.range(300_000).selectExpr(
            "string(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(sqrt(id % 1601)) ELSE id % 9001 END) AS ticker",
            "IF(id % 50 = 0, NULL, string(id % 70001)) AS author",
            "IF(id % 70 = 0, NULL, hash(id) % 100000) AS score",
            "timestamp_seconds(id * 17) AS created_utc",
        )
    pdf = df.toArrow().to_pandas()
    return df, pdf.assign(
        month=pdf.created_utc.dt.year * 100 + pdf.created_utc.dt.month
    )


def test_reach_is_within_five_percent(mentions):
    df, pdf = mentions
    with_author_pdf = pdf.dropna(subset="author")
    expected = {}
    for periods in (
        with_author_pdf.month.astype(str),
        with_author_pdf.month.map(lambda _: "all"),
    ):
        counts = with_author_pdf.groupby(["ticker", periods]).author.agg(
            ["size", "nunique"]
        )
        expected |= dict(zip(counts.index, counts.values))
    estimates = author_reach(build_monthly_author_sketches(df)).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        post_count, author_count = expected[row.ticker, row.period.replace("-", "")]
        assert row.posts == post_count and abs(row.authors - author_count) <= max(
            2, 0.05 * author_count
        )


def test_reach_from_stored_sketches_matches_direct_computation(spark, odd_dir):
    expected_df = author_reach(
        build_monthly_author_sketches(inputs.mentions(spark, odd_dir))
    )
    assert sorted(approx_ticker_reach(spark, odd_dir).collect()) == sorted(
        expected_df.collect()
    )


def test_quantile_rank_error_is_within_one_percent(mentions):
    df, pdf = mentions
    scores = pdf.dropna(subset="score").groupby("ticker").score.agg(sorted)
    estimates = estimate_score_quantiles(df).collect()
    assert {row.ticker: row.posts for row in estimates} == scores.map(len).to_dict()
    for row in estimates:
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(scores[row.ticker], value) + 1
            max_rank = bisect_right(scores[row.ticker], value)
            tolerance = 0.01 * row.posts + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.posts <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_tickers_and_exclude_rare_ones(mentions):
    df, pdf = mentions
    counts = pdf.groupby(["month", "ticker"]).size().to_dict()
    monthly_totals = pdf.groupby("month").size().to_dict()
    heavy_hitters = {
        (row.month.year * 100 + row.month.month, row.ticker): row
        for row in find_heavy_hitters(df).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * monthly_totals[key[0]]
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert (
            row.month_mentions == monthly_totals[key[0]]
            and counts[key] >= 0.005 * row.month_mentions
        )
        assert abs(row.mentions - counts[key]) <= max(1, 0.0025 * row.month_mentions)
