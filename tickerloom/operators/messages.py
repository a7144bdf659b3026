"""Serialize posts to topic messages and deserialize them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions import frames
from tickerloom.functions.numbers import parse_epoch, parse_int

# The string fields of a post message, in wire order.
POST_FIELDS = (
    "id",
    "title",
    "selftext",
    "score",
    "num_comments",
    "author",
    "created_utc",
    "url",
    "permalink",
)
# The string that represents null in a message.
NULL_PLACEHOLDER = "None"
MESSAGE_KEY = ("msg_partition", "msg_offset")
# Sort order for a post's messages; the last one holds its current state.
MESSAGE_ORDER = ("msg_time", "msg_offset", "msg_partition")
# SQL CASE branches that classify framing errors, independent of the message schema.
FRAME_ERROR_CASES = f"""WHEN msg_value IS NULL THEN 'tombstone'
                   WHEN length(msg_value) < {frames.HEADER_BYTES} THEN 'short_frame'
                   WHEN substring(msg_value, 1, 1) != X'00' THEN 'bad_magic'
                   WHEN NOT well_formed THEN 'bad_body' """


def encode_posts(fetches: DataFrame, schema_id: int, partitions: int) -> DataFrame:
    """Encode each fetched post as a message, keyed and partitioned by author and timestamped with the fetch time."""
    string_exprs = {field: f"string({field})" for field in POST_FIELDS}
    string_exprs["created_utc"] = "string(unix_seconds(created_utc)) || '.0'"
    return fetches.selectExpr(
        "id AS fetched_id",
        "fetched_at",
        *(
            f"nvl({expr}, '{NULL_PLACEHOLDER}') AS {field}"
            for field, expr in string_exprs.items()
        ),
    ).select(
        # Pass the id through unchanged to preserve any existing partitioning by fetch for the topic's join.
        F.expr("fetched_id AS id"),
        F.expr(f"pmod(hash(author), {partitions:d}) AS msg_partition"),
        F.expr("fetched_at AS msg_time"),
        F.expr("binary(author) AS msg_key"),
        frames.encode_frame(schema_id, POST_FIELDS).alias("msg_value"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded ``POST_FIELDS`` and a rejection ``reason``, which is null for valid messages."""
    return frames.with_decoded_strings(messages, "msg_value", POST_FIELDS).selectExpr(
        "* EXCEPT (well_formed)",
        f"CASE {FRAME_ERROR_CASES} WHEN id = '' THEN 'no_id' END AS reason",
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return the valid messages with their partition, offset, timestamp, schema id and decoded ``POST_FIELDS``."""
    valid_messages = validate_messages(messages).filter("reason IS NULL")
    return valid_messages.select(
        *MESSAGE_KEY,
        "msg_time",
        frames.schema_id("msg_value").alias("schema_id"),
        *POST_FIELDS,
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that ``decode_messages`` drops, unchanged, with the rejection reason."""
    return (
        validate_messages(messages)
        .filter("reason IS NOT NULL")
        .select(*messages.columns, "reason")
    )


def parse_post_fields(decoded: DataFrame) -> DataFrame:
    """Parse numeric and time fields and extract the subreddit from ``/r/<name>/...``. Invalid values become null."""
    return decoded.withColumns(
        {
            "score": parse_int("score"),
            "num_comments": parse_int("num_comments"),
            "created_utc": parse_epoch("created_utc"),
            "subreddit": F.expr("get(split(permalink, '/', 4), 2)"),
        }
    )
