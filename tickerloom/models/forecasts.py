"""Next-day forecasts. Each model is shared by all tickers and evaluated on a chronological train/test split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, percentile_approx

from tickerloom.operators.attention import daily_panel
from tickerloom.operators.bars import BAR_KEY, current_bars
from tickerloom.operators.indicators import atr, bollinger, ema, macd, rsi
from tickerloom.operators.mentions import extract_latest_mentions
from tickerloom.operators.sentiment import Scorer
from tickerloom.plans.posts import PostEnricher
from tickerloom.runtime import materialize
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, PRICE_BARS

log = logging.getLogger(__name__)

# Window sizes, in bars, for the range model's trailing mean features.
RANGE_WINDOWS = (1, 5, 10, 20)
# Added to the range before the log transform, so that zero-range days don't dominate the fit.
RANGE_FLOOR = 0.002

_BY_DATE = "PARTITION BY ticker ORDER BY date"
# Features for the direction model, all available at the end of the day.
DIRECTION_FEATURES = (
    f"ln(close / lag(close) OVER ({_BY_DATE}))",
    "rsi / 50 - 1",
    "macd_hist / close",
    "ln(try_divide(close, ema_21))",
    "ln(try_divide(close, ema_50))",
    "atr / close",
    "try_divide(close - bb_mid, bb_upper - bb_mid)",
    "log1p(posts)",
    "log1p(posts_5d)",
    "try_divide(positive - negative, posts)",
)


def _build_feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array, filling nulls with 0 and clipping values to avoid overflow in training."""
    clipped_exprs = (
        f"greatest(-1e3, least(1e3, nvl({feature}, 0D)))" for feature in features
    )
    return expr(f"array({', '.join(clipped_exprs)}) AS inputs")


def _to_training_examples(dataset: DataFrame, label_expr: str) -> DataFrame:
    return dataset.select(
        array_to_vector(col("inputs")).alias("features"), expr(f"{label_expr} AS label")
    )


def _margin(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Express a linear model's margin as SQL arithmetic, so that scoring stays within whole-stage codegen."""
    terms = (
        f"{weight!r}D * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return expr(" + ".join(terms)) + model.intercept


def _save_metrics(spark: SparkSession, output: str, metrics: DataFrame) -> None:
    log.info(
        "%s: %s",
        output,
        Store(spark, output)
        .table("metrics", ["cases"])
        .replace(metrics)
        .first()
        .asDict(),
    )


def build_range_dataset(bars: DataFrame) -> DataFrame:
    """Build features for each valid bar with a full trailing window. ``actual`` is the next bar's relative range."""
    trailing_means = {
        size: f"avg(span) OVER ({_BY_DATE} ROWS {size - 1} PRECEDING)"
        for size in RANGE_WINDOWS
    }
    return (
        bars.filter("close > 0 AND high >= low")
        .selectExpr(*BAR_KEY, "(high - low) / close AS span")
        .selectExpr(
            *BAR_KEY,
            f"row_number() OVER ({_BY_DATE}) AS seen",
            f"lead(date) OVER ({_BY_DATE}) AS next_date",
            f"lead(span) OVER ({_BY_DATE}) AS actual",
            *(
                f"ln({mean} + {RANGE_FLOOR}) AS mean_{size}"
                for size, mean in trailing_means.items()
            ),
        )
        .filter(f"seen >= {max(RANGE_WINDOWS)}")
        .select("*", _build_feature_array([f"mean_{size}" for size in RANGE_WINDOWS]))
    )


def train_range_model(
    spark: SparkSession, *, bars: str, test_from: date, output: str
) -> DataFrame:
    """Train a model and forecast the next bar's (high - low) / close for each bar on or after ``test_from``.

    Linear regression in log space estimates the median range, which minimizes absolute error.
    The model is saved to ``output/model``; ``output/metrics`` compares its MAE with a training-median baseline.
    Falls back to the trailing mean if there is no training data.
    """
    dataset = materialize(
        build_range_dataset(current_bars(PRICE_BARS.read(spark, bars)))
    )
    train_df = dataset.filter(col("next_date") < test_from)
    test_df = dataset.filter(col("date") >= test_from)
    median = train_df.select(percentile_approx("actual", 0.5)).first()[0]
    if median is None:
        test_df = test_df.withColumn("prediction", col(f"mean_{max(RANGE_WINDOWS)}"))
    else:
        examples = _to_training_examples(
            train_df, f"least(ln(actual + {RANGE_FLOOR}), 1e3)"
        )
        model = LinearRegression(solver="normal", regParam=1e-6).fit(examples)
        model.save(f"{output}/model")
        test_df = test_df.withColumn("prediction", _margin(model))
    # Round off floating-point noise that depends on task completion order.
    prediction_expr = f"round(greatest(0D, exp(least(prediction, 700)) - {RANGE_FLOOR}), 9) AS predicted"
    forecasts = test_df.selectExpr(*BAR_KEY, "actual", prediction_expr)
    metrics = forecasts.withColumn("median", lit(median).cast("double")).selectExpr(
        "count(actual) AS cases",
        "avg(abs(actual - predicted)) AS error",
        "avg(abs(actual - median)) AS baseline_error",
    )
    _save_metrics(spark, output, metrics)
    return forecasts


def build_direction_dataset(scored_mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Build features and the next-day ``rose`` label per mentioned ticker and trading day. Skips gap-filled days."""
    panel = daily_panel(
        scored_mentions, bars, rsi(), macd(), ema(21, 50), atr(), bollinger()
    )
    trading_days = panel.filter("close > 0").join(bars, list(BAR_KEY), "left_semi")
    return trading_days.select(
        *BAR_KEY,
        expr(f"lead(date) OVER ({_BY_DATE}) AS next_date"),
        expr(f"lead(close) OVER ({_BY_DATE}) > close AS rose"),
        _build_feature_array(DIRECTION_FEATURES),
    )


def train_direction_model(
    spark: SparkSession,
    *,
    posts: str,
    listing: str,
    sentiment: str | Scorer,
    bars: str,
    test_from: date,
    output: str,
) -> DataFrame:
    """Train a model and predict the probability of a higher next close for each day on or after ``test_from``.

    The logistic regression is saved to ``output/model``; ``output/metrics`` compares its accuracy with a
    majority-class baseline. Falls back to a constant probability unless the training data contains both classes.
    """
    enricher = PostEnricher.load(spark, listing, sentiment)
    mentions = extract_latest_mentions(
        FORUM_POSTS.read(spark, posts), enricher.dictionary, enricher.scorer
    )
    dataset = materialize(
        build_direction_dataset(mentions, current_bars(PRICE_BARS.read(spark, bars)))
    )
    train_df = _to_training_examples(
        dataset.filter(col("next_date") < test_from), "double(rose)"
    )
    test_df = dataset.filter(col("date") >= test_from)
    positive_rate, has_both_classes = train_df.selectExpr(
        "nvl(avg(label), 0.5D)", "min(label) < max(label)"
    ).first()
    if not has_both_classes:
        test_df = test_df.withColumn("chance", lit(positive_rate))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(train_df)
        model.save(f"{output}/model")
        test_df = test_df.withColumn("chance", 1 / (1 + exp(-_margin(model))))
    forecasts = test_df.selectExpr(
        *BAR_KEY,
        "rose",
        "round(chance, 6) AS chance_of_rise",
        "chance > 0.5 AS predicted",
    )
    metrics = forecasts.selectExpr(
        "count(rose) AS cases",
        "avg(int(rose = predicted)) AS accuracy",
        f"avg(int(rose = {positive_rate > 0.5})) AS baseline_accuracy",
    )
    _save_metrics(spark, output, metrics)
    return forecasts
