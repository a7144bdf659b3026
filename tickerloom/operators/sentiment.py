"""Sentiment scoring for post text: the scorer interface, the word-list scorer, and scorer evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, count, expr, sha2

from tickerloom.functions.literals import sql_in
from tickerloom.functions.numbers import format_percent
from tickerloom.functions.text import words
from tickerloom.runtime import materialize

EMPTY_TEXT = "Empty Text"
# Matches the input length limit of the language models that the word list substitutes for.
MAX_WORDS = 512
# Longer word lists are joined instead of inlined in the query plan. Both strategies give the same scores.
MAX_INLINE_WORDS = 20_000
RATINGS = ("negative", "neutral", "positive")

# Given a DataFrame and a text column name, a scorer adds ``<name>_label`` (Positive, Neutral or Negative)
# and ``<name>_score`` (confidence in percent). Its output for null and empty texts is ignored.
Scorer = Callable[[DataFrame, str], DataFrame]


def score_texts(rows: DataFrame, scorer: Scorer, *text_cols: str) -> DataFrame:
    """Add a label and a score for each text column. Null and empty texts get ``Empty Text`` and a null score."""
    for text_col in text_cols:
        rows = scorer(rows, text_col).selectExpr(
            *rows.columns,
            f"IF({text_col} != '', {text_col}_label, '{EMPTY_TEXT}') AS {text_col}_label",
            f"IF({text_col} != '', {text_col}_score, NULL) AS {text_col}_score",
        )
    return rows


def as_sentiment_sets(rows: DataFrame, *text_cols: str) -> DataFrame:
    """Combine each text column's label and score into ``<name>_sentiment``, for stores that use a set of strings.

    Sets are sorted, so the score comes first: ``["66.67", "Positive"]``, or just ``["Empty Text"]``.
    """
    for text_col in text_cols:
        sentiment_set = array_compact(
            array(format_percent(f"{text_col}_score"), f"{text_col}_label")
        )
        rows = rows.withColumn(f"{text_col}_sentiment", sentiment_set).drop(
            f"{text_col}_label", f"{text_col}_score"
        )
    return rows


class WordListScorer:
    """Scores text by counting positive and negative words. The score is the larger count's share of their total."""

    def __init__(
        self,
        word_list: DataFrame,
        max_words: int | None = MAX_WORDS,
        max_inline_words: int = MAX_INLINE_WORDS,
    ) -> None:
        self._max_words = max_words
        self._toned = word_list.filter("polarity != 0").select("word", "polarity")
        collected_words = self._toned.limit(max_inline_words + 1).collect()
        self._inline = (
            collected_words if len(collected_words) <= max_inline_words else None
        )

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        with_counts = (
            self._count_by_join(rows, text)
            if self._inline is None
            else self._count_in_place(rows, text)
        )
        label = "CASE WHEN _up > _down THEN 'Positive' WHEN _down > _up THEN 'Negative' ELSE 'Neutral' END"
        # Use integer arithmetic for exact half-up rounding.
        basis_points = (
            "(20000L * greatest(_up, _down) + _up + _down) DIV (2L * (_up + _down))"
        )
        return with_counts.selectExpr(
            *rows.columns,
            f"{label} AS {text}_label",
            f"IF(_up + _down > 0, ({basis_points}) / 100, 100D) AS {text}_score",
        )

    def _count_in_place(self, rows: DataFrame, text: str) -> DataFrame:
        is_positive = sql_in(
            "word", (row.word for row in self._inline if row.polarity > 0)
        )
        is_negative = sql_in(
            "word", (row.word for row in self._inline if row.polarity < 0)
        )
        return rows.withColumn("_words", words(text, self._max_words)).selectExpr(
            "*",
            f"size(filter(_words, word -> {is_positive})) AS _up",
            f"size(filter(_words, word -> {is_negative})) AS _down",
        )

    def _count_by_join(self, rows: DataFrame, text: str) -> DataFrame:
        digest = sha2(text, 256).alias("_digest")
        counts = (
            rows.select(text)
            .distinct()
            .select(digest, words(text, self._max_words).alias("_words"))
            .selectExpr("_digest", "explode(_words) AS word")
            .join(self._toned, "word")
            .groupBy("_digest")
            .agg(
                expr("count_if(polarity > 0) AS _up"),
                expr("count_if(polarity < 0) AS _down"),
            )
        )
        # With plain shuffles on both sides, adaptive execution can split a partition skewed by a frequent text.
        return rows.select("*", digest).join(materialize(counts), "_digest", "left")


def filter_valid_sentences(sentences: DataFrame) -> DataFrame:
    """Return the non-empty sentences labeled with one of the three sentiment classes."""
    return sentences.filter(f"sentence != '' AND {sql_in('label', RATINGS)}")


def evaluate_scorer(sentences: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute a scorer's precision, recall and F1 for each of the three sentiment classes."""
    confusion_matrix = (
        scorer(filter_valid_sentences(sentences), "sentence")
        .groupBy("label", "sentence_label")
        .agg(count("*").alias("sentences"))
        .selectExpr("label", "lower(sentence_label) AS guess", "sentences")
    )
    class_counts_sql = ", ".join(
        f"""struct('{rating}' AS label,
                   nvl(sum(sentences) FILTER (WHERE label = '{rating}'), 0) AS actual,
                   nvl(sum(sentences) FILTER (WHERE guess = '{rating}'), 0) AS predicted,
                   nvl(sum(sentences) FILTER (WHERE label = '{rating}' AND guess = label), 0) AS correct)"""
        for rating in RATINGS
    )
    return (
        confusion_matrix.selectExpr(f"array({class_counts_sql}) AS ratings")
        .selectExpr("inline(ratings)")
        .selectExpr(
            "*",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, actual) AS recall",
            "try_divide(2 * correct, actual + predicted) AS f1",
        )
    )
