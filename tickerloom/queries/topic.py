"""Reports on the message topic and its schema registry."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import topic_audit
from tickerloom.operators.messages import (
    MESSAGE_KEY,
    decode_messages,
    parse_post_fields,
)
from tickerloom.plans.decode import decode_by_registry
from tickerloom.plans.posts import quarantine_messages
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.tables import POST_LOG, SCHEMA_VERSIONS

REPLAY_START = datetime(2024, 10, 1, tzinfo=UTC)


def topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into its nine string fields, with its partition and offset."""
    return decode_messages(POST_LOG.load(spark, data_dir))


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable messages and return them with the failure reason."""
    quarantined = quarantine_messages(
        spark,
        topic=POST_LOG.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )
    return quarantined.selectExpr(
        *MESSAGE_KEY, "msg_time", "reason", "length(msg_value) AS value_bytes"
    )


def posts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed post."""
    return parse_post_fields(topic_decode(spark, data_dir)).drop(
        "msg_time", "schema_id"
    )


def topic_scan_from_offset(
    spark: SparkSession, data_dir: str, start: datetime = REPLAY_START
) -> DataFrame:
    """Replay each partition from the first offset whose timestamp is at or after ``start``."""
    return topic_audit.replay_from(POST_LOG.load(spark, data_dir), start)


def topic_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, offset gaps, key skew and out-of-order messages per partition."""
    return topic_audit.summarize_delivery(POST_LOG.load(spark, data_dir))


def topic_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that were delivered to the topic more than once."""
    return topic_audit.find_redeliveries(topic_decode(spark, data_dir))


def schema_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest schema version for each subject."""
    return topic_audit.get_latest_schemas(SCHEMA_VERSIONS.load(spark, data_dir))


def topic_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the schema IDs used by messages and check them against the registry."""
    return topic_audit.summarize_schema_usage(
        POST_LOG.load(spark, data_dir), SCHEMA_VERSIONS.load(spark, data_dir)
    )


def topic_registry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into the fields of the latest registered schema."""
    return decode_by_registry(
        spark,
        topic=POST_LOG.location(data_dir),
        registry=SCHEMA_VERSIONS.location(data_dir),
        store=new_scratch_location(spark, "store"),
    )
