"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, the word itself, and its membership in each
language's lexicon. Forward-backward gives each word a posterior over the languages, so a text may switch language
at any word. Words are lowercased and stripped of non-letter characters; words with no letters are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from tickerloom.llm.arrays import (
    to_list_array,
    is_run_start,
    sizes_to_group_ids,
    concat_ranges,
)
from tickerloom.llm.batches import Columns, with_text_results
from tickerloom.llm.characters import CharacterHashes
from tickerloom.llm.crf import Lattice
from tickerloom.llm.words import Words

UNDETERMINED = "und"
FEATURES = 1 << 16
AFFIX_LENGTHS, NGRAM_LENGTHS = (1, 2, 3), (1, 3)
# Number of most frequent words kept in each language's lexicon.
LEXICON_WORDS = 200
MAX_LANGUAGES = 500
# Budget for text bytes per slice times the number of languages, which determines the forward-backward array sizes.
_SLICE_CELLS = 2 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``max_documents`` labelled documents are sampled by hash, balanced across languages. Each contributes up
    to ``excerpt_words`` consecutive words from a random offset. The excerpts are split into runs of about
    ``run_words`` words and concatenated in pairs, producing code-switched text with a label for every word.
    Training maximises the likelihood of these labels with ``epochs`` steps of AdaGrad.
    """

    max_documents: int = 2000
    excerpt_words: int = 60
    run_words: int = 12
    epochs: int = 30
    learning_rate: float = 0.1
    l2: float = 0.5


@dataclass(frozen=True)
class _Tokens:
    """The dictionary-encoded words of a batch, excluding words with no letters.

    Each token has a ``text`` index, a ``position`` in that text, and an index ``kind`` into the vocabulary ``kinds``.
    """

    kinds: pa.Array
    kind: np.ndarray
    text: np.ndarray
    position: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.split(texts)
        raw = words.strings().dictionary_encode()
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(raw.dictionary, r"\PL+", "")
        ).dictionary_encode()
        vocab_ids = normalized.indices.to_numpy()[raw.indices.to_numpy()]
        non_empty = np.flatnonzero(
            pc.binary_length(normalized.dictionary).to_numpy()[vocab_ids]
        )
        text_ids = sizes_to_group_ids(words.counts)[non_empty]
        return cls(
            normalized.dictionary,
            vocab_ids[non_empty],
            text_ids,
            non_empty - words.bounds[text_ids],
            np.bincount(text_ids, None, len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each vocabulary entry."""
        words = Words.split(self.kinds)
        hashes = np.zeros(len(self.kinds), np.uint64)
        hashes[words.counts > 0] = words.hashes()
        return hashes

    def features(
        self, lexicons: list[np.ndarray]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the vocabulary id and feature id of every occurrence, for each feature group."""
        characters = CharacterHashes.of(self.kinds)
        hashes = self.hashes()
        groups = [(np.arange(len(hashes)), hashes)]
        for length in AFFIX_LENGTHS:
            vocab_ids, ngrams = characters.ngrams(length)
            prefixes = np.flatnonzero(is_run_start(vocab_ids))
            groups += [
                (vocab_ids[affixes], ngrams[affixes])
                for affixes in (prefixes, prefixes - 1)
            ]
            if length in NGRAM_LENGTHS:
                groups.append((vocab_ids, ngrams))
        for lexicon in lexicons:
            matched_ids = np.flatnonzero(pc.is_in(hashes, pa.array(lexicon)))
            groups.append((matched_ids, np.zeros(len(matched_ids), np.uint64)))
        return [
            (vocab_ids, (values.view(np.int64) + group) & (FEATURES - 1))
            for group, (vocab_ids, values) in enumerate(groups)
        ]


def _scatter_add_columns(
    values: np.ndarray, source: np.ndarray | slice, target: np.ndarray, num_columns: int
) -> np.ndarray:
    """Add column ``source[i]`` of ``values`` to column ``target[i]`` of a new array with ``num_columns`` columns."""
    return np.array(
        [np.bincount(target, row[source], num_columns) for row in values], np.float64
    )


@dataclass(frozen=True)
class LanguageModel:
    """CRF emission weights (languages by features) and transition scores, whose size is independent of corpus size."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> Columns:
        """Compute the output columns of ``identify_languages`` for a batch."""
        tokens = _Tokens.of(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        feature_groups = tokens.features(self.lexicons)
        emissions = sum(
            _scatter_add_columns(
                self.weights, feature_ids, vocab_ids, len(tokens.kinds)
            )
            for vocab_ids, feature_ids in feature_groups
        )
        posteriors = Lattice.of(
            emissions.take(tokens.kind, 1), is_run_start(tokens.text), self.transitions
        ).posteriors()
        scores = _scatter_add_columns(
            posteriors, slice(None), tokens.text, len(texts)
        ) / np.maximum(tokens.counts, 1)
        predictions = np.where(
            tokens.counts > 0, scores.argmax(axis=0), len(self.languages)
        )

        labels = posteriors.argmax(axis=0)
        is_span_start = is_run_start(tokens.text, labels)
        spans = pa.StructArray.from_arrays(
            [
                tokens.position[is_span_start],
                tokens.position[np.roll(is_span_start, -1)] + 1,
                lang_names.take(labels[is_span_start]),
            ],
            ["start", "end", "lang"],
        )
        spans_by_text = to_list_array(
            spans, np.bincount(tokens.text[is_span_start], None, len(texts))
        )
        return (
            lang_names.take(predictions),
            np.minimum(scores.max(axis=0), 1),
            spans_by_text,
        )


def train_language_model(
    documents: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train on labelled monolingual documents. With no usable text, the model's only language is ``und``."""
    sample = _sample_excerpts(
        documents.select(text_column, lang_column).toDF("text", "lang").dropna(), config
    )
    tokens = _Tokens.of(sample["text"].combine_chunks())
    sample_langs = np.array(sample["lang"].to_pylist(), object)
    if not len(tokens.kind):
        return LanguageModel(
            [UNDETERMINED], [], np.zeros((1, FEATURES)), np.zeros((1, 1))
        )
    languages = np.unique(sample_langs[tokens.counts > 0])
    labels = np.searchsorted(languages, sample_langs)[tokens.text]
    hashes = tokens.hashes()
    lexicons = []
    for label in range(len(languages)):
        words, counts = np.unique(
            hashes[tokens.kind[labels == label]], return_counts=True
        )
        lexicons.append(
            np.sort(words[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
        )
    num_langs = len(languages)
    initial_model = LanguageModel(
        languages.tolist(),
        lexicons,
        np.zeros((num_langs, FEATURES)),
        np.zeros((num_langs, num_langs)),
    )
    return _fit(initial_model, tokens, labels, config)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` and ``lang_spans`` columns.

    The predicted language has the highest expected fraction of the text's words (ties go to the first by name), and
    the score is that fraction. Each span labels the words from ``start`` to ``end`` (exclusive) as ``lang``, with
    words split on ASCII whitespace. A null text, or one without letters, is ``und`` with score 0 and no spans.
    """
    result_schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    slice_bytes = _SLICE_CELLS // max(4, len(model.languages))
    return with_text_results(
        documents, model.label, result_schema, text_column, slice_bytes=slice_bytes
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language score is positive and at least ``min_score``."""
    wrapped = documents.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        identify_languages(wrapped, model)
        .filter((col("score") > 0) & (col("score") >= min_score))
        .select("row.*")
    )


def _sample_excerpts(labelled: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample excerpts with their ``lang`` and ``text``, in an order that doesn't depend on the partitioning."""
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )
    count_map = map_from_arrays(
        lit(list(lang_counts)).cast("array<string>"),
        lit(list(lang_counts.values())).cast("array<long>"),
    )
    # A document's expected rank within its language when ordered by hash.
    expected_rank = (xxhash64("text") / 2.0**64 + 0.5) * count_map[col("lang")]
    max_offset = greatest(size("words") - config.excerpt_words, lit(0))
    excerpt = F.slice(
        "words", pmod(F.hash("text"), max_offset + 1) + 1, config.excerpt_words
    )
    return (
        labelled.withColumn("place", expected_rank)
        .filter(col("place") <= config.max_documents)
        # Split long runs of non-whitespace into chunks to bound the size of an excerpt.
        .withColumn("words", regexp_extract_all("text", lit(r"\S{1,100}"), 0))
        .select("place", "lang", array_join(excerpt, " ").alias("text"))
        .distinct()
        .orderBy("place", "lang", "text")
        .limit(config.max_documents)
        .toArrow()
    )


def _fit(
    model: LanguageModel, tokens: _Tokens, labels: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Fit the CRF with AdaGrad. The log-likelihood gradient is the observed counts minus the expected counts."""
    rng = np.random.default_rng(0)
    num_langs = len(model.languages)
    vocab_ids, feature_ids = map(np.concatenate, zip(*tokens.features(model.lexicons)))
    parameters = np.hstack((model.weights, model.transitions))
    weights, transitions = np.hsplit(parameters, [FEATURES])
    # Transitions get a higher learning rate: they are few and must grow large, while an emission sums dozens of weights.
    learning_rates = config.learning_rate * np.repeat([1, 10], [FEATURES, num_langs])
    squared_grad_sums = np.ones_like(parameters)
    for _ in range(config.epochs):
        order, is_sequence_start = _splice_random_runs(
            tokens.text, config.run_words, rng
        )
        words = tokens.kind[order]
        true_labels = labels[order]
        lattice = Lattice.of(
            _scatter_add_columns(
                weights, feature_ids, vocab_ids, len(tokens.kinds)
            ).take(words, 1),
            is_sequence_start,
            transitions,
        )
        errors = _scatter_add_columns(
            np.eye(num_langs)[:, true_labels] - lattice.posteriors(),
            slice(None),
            words,
            len(tokens.kinds),
        )
        transition_counts = np.bincount(
            (np.roll(true_labels, 1) * num_langs + true_labels)[~is_sequence_start],
            None,
            num_langs * num_langs,
        ).reshape(num_langs, num_langs)
        gradient = np.hstack(
            (
                _scatter_add_columns(errors, vocab_ids, feature_ids, FEATURES),
                transition_counts - lattice.expected_moves(),
            )
        )
        gradient -= config.l2 * parameters
        squared_grad_sums += gradient * gradient
        parameters += learning_rates * gradient / np.sqrt(squared_grad_sums)
    return replace(model, weights=weights, transitions=transitions)


def _splice_random_runs(
    text_ids: np.ndarray, run_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Split the words into runs and concatenate random pairs. Return the word order and a mask of pair starts."""
    starts = np.flatnonzero(
        is_run_start(text_ids) | (rng.random(len(text_ids)) < 1 / run_words)
    )
    run_order = rng.permutation(len(starts))
    sizes = np.diff(starts, append=len(text_ids))[run_order]
    return concat_ranges(starts[run_order], sizes), is_run_start(
        sizes_to_group_ids(sizes) // 2
    )
