"""Text scoring with a model that runs in Python, such as a pretrained transformer."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, sha2

from tickerloom.runtime import materialize

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TOKENS = 512
TEXTS_PER_CALL = 32

# Returns a (label, probability) pair for each input text.
Classifier = Callable[[Sequence[str]], Sequence[tuple[str, float]]]


@dataclass(frozen=True)
class ClassifierScorer:
    """A ``Scorer`` that wraps any classifier and runs inference once per distinct text in a column.

    ``load`` runs on the executor, once per non-empty task.
    """

    load: Callable[[], Classifier]

    def __call__(self, rows: DataFrame, text: str) -> DataFrame:
        # Capture only the loader in the UDF closure: the scorer references modules that executors may lack.
        load = self.load

        @pandas_udf("label string, probability double")
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            get_classifier = cache(load)
            for texts in batches:
                yield _classify_batch(get_classifier(), texts)

        digest = sha2(text, 256).alias("_digest")
        distinct_texts = rows.select(text).where(col(text) != "").distinct()
        predictions = materialize(
            distinct_texts.select(digest, classify(text).alias("_answer"))
        )
        scored_df = rows.select("*", digest).join(predictions, "_digest", "left")
        return scored_df.selectExpr(
            *rows.columns,
            f"initcap(_answer.label) AS {text}_label",
            f"round(100 * _answer.probability, 2) AS {text}_score",
        )


def _classify_batch(classifier: Classifier, texts: pd.Series) -> pd.DataFrame:
    """Classify texts in mini-batches grouped by length to minimize padding."""
    sorted_texts = sorted(texts, key=lambda text: (len(text), text))
    batches = (
        sorted_texts[start : start + TEXTS_PER_CALL]
        for start in range(0, len(sorted_texts), TEXTS_PER_CALL)
    )
    predictions = {
        text: prediction
        for batch in batches
        for text, prediction in zip(batch, classifier(batch), strict=True)
    }
    return pd.DataFrame(
        [predictions[text] for text in texts], columns=["label", "probability"]
    )


@dataclass(frozen=True)
class OnnxClassifier:
    """An ONNX text classifier with its tokenizer and labels. Labels are ordered by output index."""

    session: Any
    tokenizer: Any
    labels: Sequence[str]

    @classmethod
    def load(cls, folder: str, max_tokens: int = MAX_TOKENS) -> OnnxClassifier:
        """Load ``model.onnx``, ``tokenizer.json`` and ``config.json``. Requires ``onnxruntime`` and ``tokenizers``."""
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(Path(folder, "config.json").read_text())
        tokenizer = Tokenizer.from_file(str(Path(folder, "tokenizer.json")))
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
        options = onnxruntime.SessionOptions()
        # Use a single thread, since Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            Path(folder, "model.onnx"), options, providers=["CPUExecutionProvider"]
        )
        return cls(
            session,
            tokenizer,
            [
                config["id2label"][str(index)]
                for index in range(len(config["id2label"]))
            ],
        )

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        encodings = self.tokenizer.encode_batch(list(texts))
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_feed = {
            model_input.name: np.array(
                [
                    getattr(encoding, encoding_attrs[model_input.name])
                    for encoding in encodings
                ],
                np.int64,
            )
            for model_input in self.session.get_inputs()
        }
        logits = self.session.run(None, input_feed)[0].astype(np.float64)
        probabilities = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (self.labels[label_idx], float(probability))
            for label_idx, probability in zip(logits.argmax(axis=1), probabilities)
        ]


def onnx_scorer(folder: str, max_tokens: int = MAX_TOKENS) -> ClassifierScorer:
    """Create a scorer for the ONNX model in ``folder``, which must be readable by every executor."""
    return ClassifierScorer(partial(OnnxClassifier.load, folder, max_tokens))
