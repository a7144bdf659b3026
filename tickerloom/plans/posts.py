"""The posts job: decode topic messages into posts, enrich them with tickers and sentiment, and store them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sort_array, struct, when

from tickerloom.operators.keyed import latest_per_key
from tickerloom.operators.mentions import with_cashtags
from tickerloom.operators.messages import (
    MESSAGE_ORDER,
    POST_FIELDS,
    validate_messages,
    rejected_messages,
    parse_post_fields,
)
from tickerloom.operators.posts import get_latest_posts, score_post_sentiment
from tickerloom.operators.sentiment import Scorer, WordListScorer, score_texts
from tickerloom.operators.symbols import SymbolDictionary
from tickerloom.runtime import cached, run_together
from tickerloom.sources.store import POSITION, Store
from tickerloom.sources.tables import FORUM_POSTS, LISTED_SYMBOLS, SENTIMENT_WORDS
from tickerloom.sources.topic import open_topic


def _resolve_scorer(spark: SparkSession, sentiment: str | Scorer) -> Scorer:
    return (
        WordListScorer(SENTIMENT_WORDS.read(spark, sentiment))
        if isinstance(sentiment, str)
        else sentiment
    )


@dataclass(frozen=True)
class PostEnricher:
    """Adds sorted cashtags and title and body sentiment to posts. Post ids must be unique."""

    dictionary: SymbolDictionary
    scorer: Scorer

    @classmethod
    def load(
        cls, spark: SparkSession, listing: str | Store, sentiment: str | Scorer
    ) -> PostEnricher:
        """Build an enricher from ``listing`` (path or store with symbols) and ``sentiment`` (word list or scorer)."""
        symbols = (
            listing.symbols.read()
            if isinstance(listing, Store)
            else LISTED_SYMBOLS.read(spark, listing)
        )
        return cls(
            SymbolDictionary.from_listing(symbols), _resolve_scorer(spark, sentiment)
        )

    def __call__(self, posts: DataFrame) -> DataFrame:
        tagged = with_cashtags(posts, self.dictionary).withColumn(
            "cashtags", sort_array("cashtags")
        )
        return score_texts(tagged, self.scorer, "title", "selftext")


def decode_and_deduplicate(messages: DataFrame) -> DataFrame:
    """Return the latest message per post and every invalid message with its ``reason``, decoding only once.

    Invalid messages go through the same shuffle, keyed by log position, and only they retain their raw bytes.
    Deduplicating first means each post is tagged and scored once. The result is partitioned by ``id``
    alone, so aggregating each post's cashtags doesn't shuffle the text again.
    """
    is_invalid = col("reason").isNotNull()
    # Valid ids are UTF-8, which never contains the byte 0xFF, so this prefix prevents key collisions.
    surrogate_id = expr(
        "string(X'FF') || string(struct(unix_micros(msg_time), msg_offset, msg_partition))"
    )
    projected = validate_messages(messages).select(
        when(is_invalid, surrogate_id).otherwise(col("id")).alias("id"),
        *(
            when(~is_invalid, col(field)).alias(field)
            for field in POST_FIELDS
            if field != "id"
        ),
        when(is_invalid, struct(*messages.columns, "reason")).alias("rejected"),
        struct(*MESSAGE_ORDER).alias(POSITION),
    )
    return latest_per_key(projected, ["id"], [POSITION])


def upsert_and_quarantine(
    decoded: DataFrame, store: Store, enricher: PostEnricher
) -> None:
    """Idempotently upsert posts and quarantine invalid messages from cached ``decode_and_deduplicate`` output."""
    # Populate the cache first. Concurrent writers would each compute the blocks missing from their executor.
    decoded.count()
    run_together(
        store.spark,
        lambda: store.posts.upsert(
            enricher(
                parse_post_fields(decoded.filter("rejected IS NULL").drop("rejected"))
            )
        ),
        lambda: store.rejected_messages.upsert(
            decoded.filter("rejected IS NOT NULL").select("rejected.*")
        ),
    )


def ingest_messages(messages: DataFrame, store: Store, enricher: PostEnricher) -> None:
    """Upsert the posts from valid messages and quarantine the invalid messages."""
    with cached(decode_and_deduplicate(messages)) as decoded:
        upsert_and_quarantine(decoded, store, enricher)


def run_posts_job(
    spark: SparkSession,
    *,
    topic: str,
    sentiment: str | Scorer,
    store: str,
    listing: str | None = None,
) -> DataFrame:
    """Read the whole topic into the posts table, and return that table.

    Stored posts that are no longer in the topic are retained, and an older message never overwrites a newer one.
    Without a ``listing``, symbols are read from the store.
    """
    tables = Store(spark, store)
    ingest_messages(
        open_topic(spark, topic).read(),
        tables,
        PostEnricher.load(spark, listing or tables, sentiment),
    )
    return tables.read_posts()


def quarantine_messages(spark: SparkSession, *, topic: str, store: str) -> DataFrame:
    """Quarantine the topic's undecodable messages with their raw bytes, and return the full quarantine table."""
    table = Store(spark, store).rejected_messages
    table.insert(rejected_messages(open_topic(spark, topic).read()))
    return table.read()


def score_posts(
    spark: SparkSession, *, posts: str, sentiment: str | Scorer, store: str
) -> DataFrame:
    """Overwrite the ``post_scores`` table with every polled post's sentiment, for example to evaluate a model."""
    scores = score_post_sentiment(
        FORUM_POSTS.read(spark, posts), _resolve_scorer(spark, sentiment)
    )
    return Store(spark, store).table("post_scores", ["id"]).replace(scores)


def backfill_posts(
    spark: SparkSession,
    *,
    posts: str,
    listing: str,
    sentiment: str | Scorer,
    store: str,
) -> DataFrame:
    """Backfill the posts table directly from polled posts that were never published to the topic."""
    tables = Store(spark, store)
    # Order each fetch as a message with the same timestamp and a sentinel offset that sorts before any real one.
    latest_posts = get_latest_posts(FORUM_POSTS.read(spark, posts)).selectExpr(
        "*",
        "forum AS subreddit",
        f"struct(fetched_at AS msg_time, -1L AS msg_offset, -1 AS msg_partition) AS {POSITION}",
    )
    tables.posts.upsert(PostEnricher.load(spark, listing, sentiment)(latest_posts))
    return tables.read_posts()
