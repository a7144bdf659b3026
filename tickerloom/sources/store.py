"""Tables maintained by the jobs, each in its own directory under a common root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS
from tickerloom.operators.indicators import INDICATOR_COLUMNS
from tickerloom.operators.messages import MESSAGE_KEY
from tickerloom.operators.profiles import FIELD_KEY, RECORD_ORDER
from tickerloom.sources.keyed_table import KeyedTable, partition_by_bucket
from tickerloom.sources.tables import FORUM_POSTS, POST_LOG, PRICE_BARS, TICKER_PROFILES

POST_SCHEMA = (
    "id string, title string, selftext string, score int, num_comments int, author string, "
    "created_utc timestamp, url string, permalink string, subreddit string, cashtags array<string>, "
    "title_label string, title_score double, selftext_label string, selftext_score double"
)
# Metadata column with the position of each post's source message, so an older message never overwrites the post.
POSITION = "_position"
_POSITION_SCHEMA = (
    f"{POSITION} struct<msg_time: timestamp, msg_offset: bigint, msg_partition: int>"
)

INDICATOR_SCHEMA = "ticker string, date date, " + ", ".join(
    f"{n} double" for n in (*BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)
)
PROFILE_FIELD_SCHEMA = (
    "kind string, symbol string, field string, num_value double, text_value string, date_value date, "
    "fetch_id bigint, fetched_at timestamp"
)
CONSUMER_RUN_SCHEMA = (
    "run_no int, messages bigint, rejected bigint, inserted bigint, updated bigint, stale bigint, "
    "stored_posts bigint, next_offsets map<int, bigint>, posts_commit int"
)


class Store:
    """Catalog of the shared tables' names, keys and schemas. Creating a ``Store`` performs no file I/O."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

        self.posts = self.table(
            "posts", ["id"], f"{POST_SCHEMA}, {_POSITION_SCHEMA}", version=[POSITION]
        )
        self.rejected_messages = self.table(
            "rejected_messages", MESSAGE_KEY, f"{POST_LOG.schema}, reason string"
        )
        self.consumer_runs = self.table(
            "consumer_runs", ["run_no"], CONSUMER_RUN_SCHEMA
        )
        self.symbols = self.table("symbols", ["symbol"])
        self.fetched_posts = self.table(
            "fetched_posts", ["id"], FORUM_POSTS.schema, version=["fetched_at"]
        )

        self.bars = self.table(
            "bars", BAR_KEY, PRICE_BARS.schema, version=["fetched_at"]
        )
        self.indicators = self.table("indicators", BAR_KEY, INDICATOR_SCHEMA)

        self.profile_fields = self.table(
            "profile_fields",
            FIELD_KEY,
            PROFILE_FIELD_SCHEMA,
            version=RECORD_ORDER,
            partition=partition_by_bucket("symbol"),
        )
        self.wide_profiles = {
            "stock": self.table("stocks_info", ["symbol"]),
            "etf": self.table("etfs_info", ["symbol"]),
        }
        self.rejected_profiles = self.table(
            "rejected_profiles",
            ["fetch_id"],
            f"{TICKER_PROFILES.schema}, reason string",
        )

    def table(
        self,
        name: str,
        key_columns: Sequence[str],
        schema: str | None = None,
        **options,
    ) -> KeyedTable:
        """Return the named table in this store. ``options`` are passed to ``KeyedTable``."""
        return KeyedTable(
            self.spark, f"{self.location}/{name}", key_columns, schema, **options
        )

    def read_posts(self) -> DataFrame:
        """Read the posts table without the position metadata column."""
        return self.posts.read().drop(POSITION)
