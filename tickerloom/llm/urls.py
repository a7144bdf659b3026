"""Classify URLs as allowed or blocked using explicit rules, falling back to character n-gram logistic regression."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tickerloom.llm.arrays import mix64
from tickerloom.llm.batches import unique_column_name
from tickerloom.llm.characters import CharacterHashes
from tickerloom.llm.linear import Ftrl, LogisticModel, SparseRows
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import materialize

NGRAM_LENGTHS = (3, 4, 5)
# Rule tables up to this estimated size are broadcast. Larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters.

    Return an empty string if the URL is null or has no ``://``.
    """
    return _lower_ascii(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: str | Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def url_features(addresses: pa.Array) -> SparseRows:
    """Extract hashed character n-grams from ``host#path`` strings, with separate features for host and path."""
    parts = pc.split_pattern(addresses, "#", max_splits=1)
    features = []
    for index in range(2):
        chars = CharacterHashes.of(
            pc.binary_join_element_wise("^", pc.list_element(parts, index), "$", "")
        )
        features += [
            (row, mix64(hashes + np.uint64(index)))
            for row, hashes in map(chars.ngrams, NGRAM_LENGTHS)
        ]
    return SparseRows.of(len(addresses), *features)


def train_url_model(
    labelled_df: DataFrame, max_examples: int = 100_000, optimizer: Ftrl = Ftrl()
) -> LogisticModel:
    """Train a URL classifier on the ``url`` and ``blocked`` columns.

    Rows with a null in either column are dropped. At most ``max_examples`` distinct examples are sampled by hash.
    """
    valid_df = labelled_df.dropna(subset=["url", "blocked"]).select(
        concat_ws("#", url_host("url"), url_path("url")).alias("text"),
        col("blocked").cast("int").alias("label"),
    )
    train_df = materialize(
        valid_df.distinct().orderBy(xxhash64("text"), "label").limit(max_examples)
    )
    return LogisticModel.train(train_df, train_df.count(), url_features, optimizer)


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    model: LogisticModel,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` or null, ``verdict`` (allow or block) and the model's ``score``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns; rows with nulls are ignored. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest matching rule takes precedence,
    with ties resolved in favour of blocking. If no rule matches, the URL is blocked when its score exceeds
    ``threshold``. A null or malformed URL is scored with an empty host and path.
    """
    parsed_df = pages_df.withColumns(
        {"host": url_host(url_column), "path": url_path(url_column)}
    )
    best = col(name := unique_column_name(parsed_df))
    df = _with_best_rule(parsed_df, rules_df, name).withColumns(
        {"rule": best["rule"], "verdict": best["verdict"]}
    )
    scored_df = model.with_scores(df.drop(name), concat_ws("#", "host", "path"))
    predicted_verdict = when(col("score") > threshold, "block").otherwise("allow")
    return scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _lower_ascii(text: str | Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_best_rule(pages_df: DataFrame, rules_df: DataFrame, name: str) -> DataFrame:
    """Add each page's longest matching rule, or null, as the struct column ``name``.

    Host suffixes are matched with one equi-join per distinct rule depth (the number of labels in a rule's host).
    """
    rules_df = rules_df.select(
        _lower_ascii("host").alias("suffix"), "path", "verdict"
    ).dropna()
    rules_df = rules_df.withColumns(
        {"rule": concat("suffix", "path"), "depth": size(split("suffix", r"\."))}
    )
    depths, estimated_bytes = rules_df.agg(
        collect_set("depth"), F.sum(2 * octet_length("rule") + 100)
    ).first()
    rule_struct = struct(length("rule"), "verdict", "rule", "path")
    lookup_df = rules_df.groupBy("suffix", "depth").agg(
        collect_set(rule_struct).alias("rules")
    )

    df = pages_df.select(
        struct("*").alias("page"),
        lit(None).cast(lookup_df.schema[-1].dataType.elementType),
    )
    df = df.toDF("page", "best")
    matching_rules = F.filter(
        "rules", lambda rule: startswith("page.path", rule["path"])
    )
    for depth in sorted(depths):
        df = df.withColumn("suffix", substring_index("page.host", ".", -depth))
        depth_rules_df = lookup_df.filter(col("depth") == depth)
        if estimated_bytes <= MAX_BROADCAST_BYTES:
            df = df.join(broadcast(depth_rules_df), "suffix", "left")
        else:
            df = salted_join(
                df, depth_rules_df, ["suffix"], ["page.host", "page.path"], "left"
            )
        df = df.select(
            "page", greatest("best", array_max(matching_rules)).alias("best")
        )
    return df.select("page.*", col("best").alias(name))
