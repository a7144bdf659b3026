"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Prevents a stream from reading the entire backlog in its first micro-batch.
DEFAULT_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class InputTable:
    """Definition of a Parquet input table, stored as a single file or a directory of files."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table from ``location`` using the declared schema."""
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.location(data_dir))

    def stream(
        self, spark: SparkSession, source_dir: str, batch_size: int | None = None
    ) -> DataFrame:
        """Stream files arriving under ``source_dir``, at most ``batch_size`` files per micro-batch."""
        rate_limit = (
            {"maxFilesPerTrigger": batch_size}
            if batch_size
            else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
        )
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, **rate_limit)
            .parquet(source_dir)
        )


FORUM_POSTS = InputTable(
    "forum_posts",
    "id string, fetched_at timestamp, forum string, title string, selftext string, score int, "
    "num_comments int, author string, created_utc timestamp, url string, permalink string",
)
POST_LOG = InputTable(
    "post_log",
    "msg_partition int, msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary",
)
SCHEMA_VERSIONS = InputTable(
    "schema_versions",
    "subject string, version int, schema_id bigint, schema_text string",
)
LISTED_SYMBOLS = InputTable(
    "listed_symbols",
    "symbol string, name string, exchange string, asset_type string, ipo_date string, "
    "delisting_date string, status string",
)
PRICE_BARS = InputTable(
    "price_bars",
    "ticker string, date date, open double, high double, low double, close double, volume double, "
    "fetched_at timestamp",
)
TICKER_PROFILES = InputTable(
    "ticker_profiles",
    "fetch_id bigint, symbol string, fetched_at timestamp, info string",
)
QUOTE_REPLIES = InputTable(
    "quote_replies",
    "request_id bigint, ticker string, requested_at timestamp, status int, body string",
)
FACT_LABELS = InputTable(
    "fact_labels", "kind string, ordinal int, field string, label string"
)
SENTIMENT_WORDS = InputTable("sentiment_words", "word string, polarity int")
LABELED_SENTENCES = InputTable(
    "labeled_sentences",
    "sentence_id bigint, sentence string, label string, held_out boolean",
)

INPUT_TABLES = (
    FORUM_POSTS,
    POST_LOG,
    SCHEMA_VERSIONS,
    LISTED_SYMBOLS,
    PRICE_BARS,
    TICKER_PROFILES,
    QUOTE_REPLIES,
    FACT_LABELS,
    SENTIMENT_WORDS,
    LABELED_SENTENCES,
)
