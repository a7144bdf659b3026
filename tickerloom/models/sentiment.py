"""A three-class sentiment model trained on labeled sentences.

Uses naive Bayes on binary bag-of-words features. Training only computes counts per word and label, so it
is non-iterative, scales as a Spark aggregation and is deterministic.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, mode, pmod, rint, transform

from tickerloom.functions.literals import sql_string
from tickerloom.functions.text import words
from tickerloom.operators.sentiment import MAX_WORDS, RATINGS, filter_valid_sentences
from tickerloom.sources.store import Store
from tickerloom.sources.tables import LABELED_SENTENCES

log = logging.getLogger(__name__)

# Number of buckets for feature hashing, which bounds the model size without dropping any words.
HASHED_FEATURES = 1 << 20
_RATINGS = f"array({', '.join(map(sql_string, RATINGS))})"


def _hashed_words(text: str, limit: int | None = None) -> Column:
    return transform(
        words(text, limit),
        lambda word: pmod(F.hash(word), lit(HASHED_FEATURES)).cast("string"),
    )


@dataclass(frozen=True)
class SentimentModel:
    """A trained sentiment model. Implements ``Scorer``, so it can replace the lexicon scorer in any job."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, sentences: DataFrame) -> SentimentModel:
        """Train on the valid sentences, excluding the held-out set."""
        train_df = (
            filter_valid_sentences(sentences)
            .filter("NOT held_out")
            .select("sentence", "label")
        )
        # Add each label's name as an example, so the model has all three classes even if the data lacks some.
        seed_examples = sentences.sparkSession.sql(
            f"SELECT col AS sentence, col AS label FROM explode({_RATINGS})"
        )
        examples = train_df.union(seed_examples).select(
            _hashed_words("sentence").alias("_words"),
            expr(f"array_position({_RATINGS}, label) - 1 AS label"),
        )
        # The vocabulary is large enough for every hash but excludes unseen ones, which would distort the smoothing.
        vectorizer = CountVectorizer(
            inputCol="_words",
            outputCol="_features",
            binary=True,
            vocabSize=HASHED_FEATURES,
        )
        classifier = NaiveBayes(
            featuresCol="_features",
            probabilityCol="_odds",
            rawPredictionCol="",
            predictionCol="",
        )
        return cls(Pipeline(stages=[vectorizer, classifier]).fit(examples))

    @classmethod
    def load(cls, path: str) -> SentimentModel:
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def predict(
        self, rows: DataFrame, text: str, max_words: int | None = None
    ) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``. Truncates to ``max_words`` if set."""
        tokenized_df = rows.withColumn(
            "_words", _hashed_words(f"nvl({text}, '')", max_words)
        )
        return (
            self.pipeline.transform(tokenized_df)
            # Round off floating-point noise that depends on the vocabulary order of equally frequent words.
            .withColumn(
                "_odds",
                transform(
                    vector_to_array(col("_odds")),
                    lambda probability: rint(probability * 1e9) / 1e9,
                ),
            ).selectExpr(
                *rows.columns,
                f"element_at({_RATINGS}, int(array_position(_odds, array_max(_odds)))) AS predicted",
                "greatest(array_max(_odds), 1 / size(_odds)) AS confidence",
            )
        )

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        return self.predict(rows, text, MAX_WORDS).selectExpr(
            *rows.columns,
            f"initcap(predicted) AS {text}_label",
            f"round(100 * confidence, 2) AS {text}_score",
        )


def train_sentiment_model(
    spark: SparkSession, *, sentences: str, output: str
) -> DataFrame:
    """Train a model, save it to ``output/model`` and return its predictions for the held-out sentences.

    The ``output/metrics`` table compares its accuracy with a majority-class baseline from the training set.
    """
    valid_df = filter_valid_sentences(LABELED_SENTENCES.read(spark, sentences))
    store = Store(spark, output)
    model = SentimentModel.fit(valid_df)
    model.save(f"{output}/model")
    predictions = model.predict(valid_df.filter("held_out"), "sentence").select(
        "sentence_id", "label", "predicted", "confidence"
    )
    majority_label = (
        valid_df.filter("NOT held_out")
        .select(mode("label", deterministic=True))
        .scalar()
    )
    metrics = predictions.withColumn("commonest", majority_label).selectExpr(
        "count(*) AS cases",
        "avg(int(predicted = label)) AS accuracy",
        "avg(int(commonest = label)) AS baseline_accuracy",
    )
    log.info(
        "Sentiment model: %s",
        store.table("metrics", ["cases"]).replace(metrics).first().asDict(),
    )
    return predictions
