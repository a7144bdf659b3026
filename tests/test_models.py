"""Tests for model quality on held-out data, reproducibility and data leakage. Inline texts are synthetic."""

from datetime import date
from itertools import islice, product
from random import Random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.building import (
    make_bar_row,
    make_post_row,
    make_dataframe,
    generate_weekdays,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tickerloom.models.clusters import FEATURES, cluster_tickers
from tickerloom.models.forecasts import train_range_model
from tickerloom.models.pretrained import ClassifierScorer, OnnxClassifier
from tickerloom.models.sentiment import SentimentModel, train_sentiment_model
from tickerloom.operators.sentiment import score_texts
from tickerloom.queries import models as reports
from tickerloom.queries.models_sql import BEHAVIOR_FEATURES, RANGE_CASES
from tickerloom.queries.posts import post_sentiment
from tickerloom.sources.tables import LABELED_SENTENCES, PRICE_BARS


def _read_metrics(store):
    return store.table("metrics", ["cases"]).read().first()


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.10), ("sf0.1", 0.30)])
def test_sentiment_model_beats_majority_class_baseline(
    spark, data_root, store, scale, margin
):
    location = LABELED_SENTENCES.location(str(data_root / scale))
    predictions = train_sentiment_model(
        spark, sentences=location, output=store.location
    ).toPandas()
    labeled = (
        pq.read_table(location)
        .to_pandas()
        .query(
            "sentence.str.len() > 0 and label in ('negative', 'neutral', 'positive')"
        )
    )
    accuracy = (predictions.predicted == predictions.label).mean()
    baseline = (predictions.label == labeled[~labeled.held_out].label.mode()[0]).mean()
    assert sorted(predictions.sentence_id) == sorted(
        labeled[labeled.held_out].sentence_id
    )
    assert accuracy >= baseline + margin
    assert predictions.confidence.between(1 / 3, 1).all()
    assert tuple(_read_metrics(store)) == pytest.approx(
        (len(predictions), accuracy, baseline)
    )


def test_sentiment_model_ignores_held_out_labels_and_is_case_insensitive(spark):
    def predict(held_out_label):
        rows = [
            ("fine day", "positive", False),
            ("grim day", "negative", False),
            *[("fine", held_out_label, True)] * 9,
        ]
        labeled = [dict(zip(("sentence", "label", "held_out"), row)) for row in rows]
        model = SentimentModel.fit(make_dataframe(spark, LABELED_SENTENCES, labeled))
        texts_df = spark.createDataFrame(
            [("fine",), ("FINE!",), ("grim",), (None,)], "text string"
        )
        return [row[1:] for row in score_texts(texts_df, model, "text").collect()]

    predictions = predict("negative")
    assert predictions == predict("neutral") and predictions[0] == predictions[1]
    assert [label for label, _ in predictions] == [
        "Positive",
        "Positive",
        "Negative",
        "Empty Text",
    ]


def test_predict_uses_rare_words_and_words_beyond_post_word_limit(spark):
    common_text = " ".join(
        map("".join, islice(product("abcdefghijklmnopqrstuvw", repeat=4), 270_000))
    )
    rows = [
        (common_text, "neutral"),
        (common_text, "neutral"),
        ("rarest", "positive"),
        *[("grimmest", "negative")] * 2,
    ]
    labeled = [
        {"sentence": sentence, "label": label, "held_out": False}
        for sentence, label in rows
    ]
    model = SentimentModel.fit(make_dataframe(spark, LABELED_SENTENCES, labeled))
    texts_df = spark.createDataFrame(
        [("unknown",), ("rarest",), ("unknown " * 512 + "rarest",)], "text string"
    )
    unknown_pred, rare_pred, long_text_pred = (
        row[1:] for row in model.predict(texts_df, "text").collect()
    )
    assert unknown_pred != rare_pred == long_text_pred
    post_scores = [row[1:] for row in model(texts_df, "text").collect()]
    assert post_scores[0] == post_scores[2] != post_scores[1]


def test_trained_model_mostly_agrees_with_word_list(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    model_scores = (
        reports.sentiment_model_score_posts(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
    )
    word_list_scores = (
        post_sentiment(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("id")
        .loc[model_scores.index]
    )
    has_polarity = word_list_scores.title_label.isin(["Positive", "Negative"])
    assert (model_scores.title_label == word_list_scores.title_label)[
        has_polarity
    ].mean() >= 0.75
    assert model_scores.selftext_score.isna().equals(
        word_list_scores.selftext_score.isna()
    )
    assert model_scores.title_score.dropna().between(33.33, 100).all()


def test_python_classifier_loads_once_per_task_and_skips_empty_text(cluster_like):
    load_count = cluster_like.sparkContext.accumulator(0)

    def load_classifier():
        load_count.add(1)
        return lambda texts: [
            ("negative" if "!" in text else "POSITIVE", 1 / len(text)) for text in texts
        ]

    texts_df = cluster_like.range(1000, numPartitions=2).selectExpr(
        "array('ab', 'no!', '', NULL)[id % 4] AS text"
    )
    predictions = set(
        map(
            tuple,
            score_texts(texts_df, ClassifierScorer(load_classifier), "text").collect(),
        )
    )
    assert predictions == {
        ("ab", "Positive", 50),
        ("no!", "Negative", 33.33),
        ("", "Empty Text", None),
        (None, "Empty Text", None),
    }
    assert load_count.value == 2


def test_python_classifier_deduplicates_texts_across_batches_and_tasks(cluster_like):
    classified_count = cluster_like.sparkContext.accumulator(0)

    def classify(texts):
        classified_count.add(len(texts))
        return [("positive", len(text) / 100) for text in texts]

    texts_df = cluster_like.range(1000, numPartitions=4).selectExpr(
        "id", "repeat('a', id % 20 + 1) AS text"
    )
    scored_rows = score_texts(
        texts_df, ClassifierScorer(lambda: classify), "text"
    ).collect()
    assert sorted(map(tuple, scored_rows)) == [
        (i, "a" * (i % 20 + 1), "Positive", i % 20 + 1) for i in range(1000)
    ]
    assert classified_count.value == 20


def test_onnx_model_receives_its_declared_inputs():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "up": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_padding()

    def run(_, feed):
        assert feed.keys() == {"input_ids", "attention_mask"}
        known_token_counts = feed["input_ids"].sum(axis=1)
        return [
            np.column_stack(
                [
                    feed["attention_mask"].sum(axis=1) - known_token_counts,
                    known_token_counts,
                ]
            )
        ]

    inputs = [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]
    classifier = OnnxClassifier(
        SimpleNamespace(get_inputs=lambda: inputs, run=run),
        tokenizer,
        ["neutral", "positive"],
    )
    labels, probabilities = zip(*classifier(["up up", "flat"]))
    assert labels == ("positive", "neutral") and probabilities == pytest.approx(
        1 / (1 + np.exp([-2, -1]))
    )


def test_clusters_are_converged_compact_and_deterministic(spark, sample_dir):
    result_df = reports.ticker_behavior_clusters(spark, sample_dir)
    assert_same_rows(
        result_df.drop("cluster").toArrow(), run_sql(BEHAVIOR_FEATURES, sample_dir)
    )
    assert sorted(
        cluster_tickers(result_df.drop("cluster").repartition(5)).collect()
    ) == sorted(result_df.collect())
    pdf = result_df.toPandas()
    points = (
        (pdf[list(FEATURES)] - pdf[list(FEATURES)].mean())
        / pdf[list(FEATURES)].std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.cluster).all()
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("different", [1, 2, 4])
def test_cluster_count_matches_distinct_point_count(spark, different):
    rows = [(str(i), 0.1 * (i % different), 0.3, 0.0) for i in range(12)]
    clusters = cluster_tickers(
        spark.createDataFrame(rows, ["ticker", *FEATURES])
    ).collect()
    assert all(row.cluster == int(row.ticker) % different for row in clusters)


def test_clustering_handles_non_finite_features(spark):
    rows = [
        (str(i), value, float(i), 0.0)
        for i, value in enumerate([0.1, 0.2, 0.9, np.nan, np.inf])
    ]
    clusters = cluster_tickers(
        spark.createDataFrame(rows, ["ticker", *FEATURES])
    ).collect()
    assert len(clusters) == 5 and {row.cluster for row in clusters} == {0, 1, 2, 3}


def test_range_model_beats_median_baseline(spark, sample_dir, store):
    bars_path = PRICE_BARS.location(sample_dir)
    forecasts_df = train_range_model(
        spark, bars=bars_path, test_from=reports.TEST_FROM, output=store.location
    )
    assert_same_rows(
        forecasts_df.drop("predicted").toArrow(), run_sql(RANGE_CASES, sample_dir)
    )
    pdf = forecasts_df.toPandas()
    metrics = _read_metrics(store)
    assert metrics.error == pytest.approx((pdf.actual - pdf.predicted).abs().mean())
    assert metrics.error <= 0.85 * metrics.baseline_error


@pytest.mark.parametrize(
    ("report", "forecast"),
    [
        (reports.next_day_range_model, "predicted"),
        (reports.next_day_direction_model, "chance_of_rise"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, odd_dir, tmp_path, report, forecast):
    tables = generate_edge_case_tables()
    tables["price_bars"] = [
        row for row in tables["price_bars"] if row["date"] <= date(2024, 11, 15)
    ]
    truncated, full = (
        report(spark, data_dir).toPandas()
        for data_dir in (write_tables(tmp_path, **tables), odd_dir)
    )
    joined = pd.merge(truncated, full, on=["ticker", "date"])
    assert len(joined) == len(truncated) > 0
    assert np.isfinite(full[forecast]).all() and (full[forecast] >= 0).all()
    np.testing.assert_allclose(
        joined[f"{forecast}_x"], joined[f"{forecast}_y"], atol=2e-6
    )


def test_direction_model_learns_predictive_sentiment_signal(spark, tmp_path):
    rng = Random(8)
    bars = []
    fetches = []
    close = 100.0
    for day in generate_weekdays(date(2024, 1, 1), 260):
        rises = rng.random() < 0.5
        bars.append(make_bar_row("QV", day, close))
        fetches.append(
            make_post_row(
                str(day), created=f"{day} 10:00", title="QV good" if rises else "QV bad"
            )
        )
        close *= 1.01 if rises else 0.99
    words = [{"word": "good", "polarity": 1}, {"word": "bad", "polarity": -1}]
    data_dir = write_tables(
        tmp_path,
        price_bars=bars,
        forum_posts=fetches,
        listed_symbols=[{"symbol": "QV"}],
        sentiment_words=words,
    )
    predictions = reports.next_day_direction_model(spark, data_dir).toPandas().dropna()
    assert (
        len(predictions) > 50
        and (predictions.predicted == predictions.rose).mean() > 0.9
    )


@pytest.mark.parametrize("first_day", [date(2024, 6, 3), date(2024, 10, 1)])
def test_forecasts_handle_constant_or_empty_training_data(spark, tmp_path, first_day):
    bars = [make_bar_row("QV", day, 10.0) for day in generate_weekdays(first_day, 120)]
    data_dir = write_tables(
        tmp_path,
        price_bars=bars,
        forum_posts=[make_post_row("a", title="QV")],
        listed_symbols=[{"symbol": "QV"}],
    )
    assert {
        row.predicted for row in reports.next_day_range_model(spark, data_dir).collect()
    } == {0.2}
    assert {
        row.predicted
        for row in reports.next_day_direction_model(spark, data_dir).collect()
    } == {False}
