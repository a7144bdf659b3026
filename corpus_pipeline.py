"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct, when

from tickerloom.llm import bpe, decontamination, language, minhash, substrings
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS
from tickerloom.runtime import new_scratch_location


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no known language covering half of its words.

    The model is trained on the ``lang`` column. If all labels are null, every text containing a letter is kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity >= 0.8 on 5-word shingles, keeping one row with the lowest ID.

    Rows with a null ID or no words are always kept.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.MinHash(shingle_words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 20 or more words, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Rows with a null ID or no words pass through unchanged.
    """
    deduped_df = substrings.remove_repeated_passages(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Rows with a null ID or text are kept."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` (empty for null text), token count and SHA-256 of the decoded text."""
    vocabulary = bpe.Vocabulary.read()
    decoded_hash = sha2(bpe.decode("token_ids", vocabulary), 256).alias(
        "decoded_sha256"
    )
    return bpe.encode(docs, vocabulary).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", decoded_hash
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in shared scratch storage for the next stage."""
    scratch_dir = new_scratch_location(spark, "corpus")
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
