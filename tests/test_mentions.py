"""Tests for ticker mention extraction and sentiment scoring. All posts are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.building import make_post_row, make_dataframe
from tests.comparing import assert_same_rows
from tickerloom.operators.mentions import extract_latest_cashtags, get_posts_by_ticker
from tickerloom.operators.sentiment import WordListScorer, score_texts
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.queries.posts import post_sentiment
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS, SENTIMENT_WORDS

BOUNDARY_CASES = {
    "QVX to the moon": ["QVX"],
    "buy $QVX now": ["QVX"],
    "x$AAZZ": ["AAZZ"],
    "$$F": ["F"],
    "AAZZ, no": [],
    "(QVX)": [],
    "QVX\nAAZZ": [],
    "qvx QVX\n": ["QVX"],
    "QVX\r\n": ["QVX"],
    "QVX\n\n": [],
    "AA AAZZ A AA": ["AA", "AAZZ", "A"],
    "$A$AA F": ["AA", "F"],
    "QVxB QV.B": ["QV.B"],
    "": [],
}


def _make_dictionary(spark, symbols, **options):
    return SymbolDictionary.from_listing(
        make_dataframe(spark, LISTED_SYMBOLS, [{"symbol": s} for s in symbols]),
        **options,
    )


def _extract_cashtags(spark, texts, dictionary):
    fetches_df = make_dataframe(
        spark,
        FORUM_POSTS,
        [make_post_row(str(i), title=text) for i, text in enumerate(texts)],
    )
    return {
        row.title: row.cashtags
        for row in extract_latest_cashtags(fetches_df, dictionary, ["title"]).collect()
    }


def test_mentions_respect_token_boundaries(spark):
    dictionary = _make_dictionary(spark, ["QVX", "A", "AA", "AAZZ", "QV.B", "F"])
    assert _extract_cashtags(spark, BOUNDARY_CASES, dictionary) == BOUNDARY_CASES


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_cashtags_match_reference_regex_on_random_texts(
    cluster_like, max_broadcast_bytes
):
    rng = Random(2)
    symbols = ["A", "AB", "BAB", "A.B", "b"]
    texts = {
        "".join(rng.choices("AAABBb.  $\n\r\x85", k=rng.randint(0, 12)))
        for _ in range(5000)
    }
    pattern = re.compile(
        f"(?<![^ $])(?:{'|'.join(map(re.escape, symbols))})(?= |(?:\r\n|[\n\r\x85])?\\Z)"
    )
    dictionary = _make_dictionary(
        cluster_like, symbols, max_broadcast_bytes=max_broadcast_bytes
    )
    assert _extract_cashtags(cluster_like, texts, dictionary) == {
        text: list(dict.fromkeys(pattern.findall(text))) for text in texts
    }


def test_large_text_is_searched_without_truncation(spark):
    fetches_df = make_dataframe(
        spark, FORUM_POSTS, [make_post_row("a", selftext="QV word " * 300_000 + "ZZ")]
    )
    (post,) = extract_latest_cashtags(
        fetches_df, _make_dictionary(spark, ["QV", "ZZ"]), ["selftext"]
    ).collect()
    assert (post.cashtags, post.occurrences, len(post.selftext)) == (
        ["QV", "ZZ"],
        300_001,
        2_400_002,
    )


def test_listing_without_valid_symbols_matches_nothing(spark):
    assert _extract_cashtags(
        spark, ["A B"], _make_dictionary(spark, [None, "", "A B"])
    ) == {"A B": []}


def test_mention_removed_by_edit_is_excluded(spark):
    fetches = [
        make_post_row("gone", title="QV"),
        make_post_row("gone", "2024-03-02", title="-"),
        make_post_row("kept", selftext="ZZ $QV"),
    ]
    matched_df = get_posts_by_ticker(
        make_dataframe(spark, FORUM_POSTS, fetches),
        _make_dictionary(spark, ["QV", "ZZ"]),
        "QV",
    )
    assert [(row.id, row.cashtags) for row in matched_df.collect()] == [
        ("kept", ["QV", "ZZ"])
    ]


def _compute_scores(spark, texts, **options):
    words_df = make_dataframe(
        spark,
        SENTIMENT_WORDS,
        [{"word": "up", "polarity": 1}, {"word": "sink", "polarity": -1}],
    )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        row.text: row[1:]
        for row in score_texts(
            texts_df, WordListScorer(words_df, **options), "text"
        ).collect()
    }


def test_word_list_scores(spark):
    expected = {
        None: ("Empty Text", None),
        "": ("Empty Text", None),
        " ": ("Neutral", 100.0),
        "UP, up and sink": ("Positive", 66.67),
        "up2sink": ("Neutral", 50.0),
        "sin\N{KELVIN SIGN}": ("Neutral", 100.0),
        "sink " * 17 + "up " * 15: ("Negative", 53.13),
    }
    assert _compute_scores(spark, expected) == expected


def test_word_limit_can_be_disabled(spark):
    text = "word " * 512 + "up"
    assert _compute_scores(spark, [text])[text] == ("Neutral", 100.0)
    assert _compute_scores(spark, [text], max_words=None)[text] == ("Positive", 100.0)


def test_joined_and_inlined_word_lists_give_same_scores(cluster_like, odd_dir):
    join_scorer = WordListScorer(
        SENTIMENT_WORDS.load(cluster_like, odd_dir), max_inline_words=2
    )
    assert_same_rows(
        post_sentiment(cluster_like, odd_dir, join_scorer).toArrow(),
        post_sentiment(cluster_like, odd_dir).toArrow(),
    )


def test_post_sentiment_accepts_custom_scorer(spark, odd_dir):
    def score_as_positive(df, text_col):
        return df.withColumns(
            {f"{text_col}_label": lit("Positive"), f"{text_col}_score": lit(51.0)}
        )

    scores_df = (
        post_sentiment(spark, odd_dir, score_as_positive)
        .select("title_label", "title_score")
        .distinct()
    )
    assert set(map(tuple, scores_df.collect())) == {
        ("Positive", 51.0),
        ("Empty Text", None),
    }
