"""Report queries. Each takes ``(spark, data_dir)`` and applies one corpus operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tickerloom.llm import (
    bpe,
    chat,
    decontamination,
    embeddings,
    language,
    minhash,
    quality,
    sharding,
    substrings,
)
from tickerloom.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS
from tickerloom.runtime import new_scratch_location

SHARDS = 64


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word passages, and a digest of the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        DOCUMENTS.load(spark, data_dir), window=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read()
    return bpe.encode(DOCUMENTS.load(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item, and report each one's best match."""
    flagged = decontamination.flag_contaminated(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "item_id", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = quality.train_quality_model(
        documents, LABELS.load(spark, data_dir).filter(~held_out)
    )
    scored = quality.score_quality(documents, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 balanced shards and return each document's slot and shard."""
    sharded = sharding.assign_shards(DOCUMENTS.load(spark, data_dir), range(SHARDS))
    stored = sharding.write_shards(sharded, new_scratch_location(spark, "shards"))
    return stored.select(
        "doc_id", "slot", "shard", sha2("text", 256).alias("text_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (word bigram Jaccard similarity >= 0.8) and whether it is kept."""
    return minhash.near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), minhash.MinHash(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), its group, and whether it is kept."""
    return embeddings.near_duplicate_vectors(
        EMBEDDINGS.load(spark, data_dir), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = _in_fold(3, 1)
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("lang_spans").alias("n_spans"),
    )


def read_back_conversations(windows: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and loss targets, using only the formatted windows.

    A digest needs its whole input in order, so all windows of a conversation are collected into one row.
    """
    turns = F.filter(
        chat.parse_turns("text"), lambda _, index: index >= col("context_turns")
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_windows = windows.withColumn("turns", turns).withColumns(
        {
            "said": array_join(lines, ""),
            "learned": array_join(chat.targets("text", "loss_spans"), ""),
        }
    )
    conversations = parsed_windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
        sort_array(collect_list(struct("token_offset", "said", "learned"))).alias(
            "parts"
        ),
    )
    target_text = array_join("parts.learned", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.said", ""), 256).alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
