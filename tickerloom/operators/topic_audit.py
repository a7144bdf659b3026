"""Replay and health checks for the message topic and its schema registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, max_by

from tickerloom.functions import frames
from tickerloom.operators.keyed import with_preceding_max
from tickerloom.operators.messages import POST_FIELDS
from tickerloom.runtime import broadcast_if_small, materialize

POST_SUBJECT = "post_log-value"


def replay_from(messages: DataFrame, start_time: datetime) -> DataFrame:
    """Replay each partition from its first message at or after ``start_time``, like a consumer seeking by timestamp."""
    start_offsets = materialize(
        messages.filter(col("msg_time") >= start_time)
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("start_offset"))
    )
    num_partitions, min_offset = start_offsets.selectExpr(
        "count(*)", "min(start_offset)"
    ).first()
    return (
        # A literal predicate can be pushed down, so the scan skips segments before the lowest start offset.
        messages.filter(col("msg_offset") >= lit(min_offset))
        .join(broadcast_if_small(start_offsets, num_partitions), "msg_partition")
        .filter("msg_offset >= start_offset")
        .select(
            "msg_partition",
            "msg_offset",
            "start_offset",
            "msg_time",
            "msg_key",
            "msg_value",
        )
    )


def summarize_delivery(messages: DataFrame) -> DataFrame:
    """Summarize each partition's message count, offset range and gaps, bytes, key skew, and out-of-order messages."""
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
        expr("sum(nvl(length(msg_value), 0)) AS value_bytes"),
    )
    partition_stats = key_stats.groupBy("msg_partition").agg(
        expr("sum(messages) AS messages"),
        expr("min(lowest) AS first_offset"),
        expr("max(highest) AS last_offset"),
        expr("max(highest) - min(lowest) - (sum(messages) - 1) AS missing_offsets"),
        expr("sum(value_bytes) AS value_bytes"),
        expr("sum(IF(msg_key IS NULL, messages, 0)) AS null_keys"),
        expr("count(msg_key) AS distinct_keys"),
        expr("max(IF(msg_key IS NULL, 0, messages)) AS top_key_messages"),
    )
    timestamps = messages.select("msg_partition", "msg_offset", "msg_time")
    out_of_order_counts = (
        with_preceding_max(
            timestamps, ["msg_partition"], ["msg_offset"], newest_before=col("msg_time")
        )
        .groupBy("msg_partition")
        .agg(expr("count_if(msg_time < newest_before) AS out_of_order"))
    )
    return partition_stats.join(out_of_order_counts, "msg_partition")


def find_redeliveries(decoded: DataFrame) -> DataFrame:
    """Find posts delivered more than once, flagging those whose latest version is ambiguous by timestamp alone."""
    # Hash the nine text fields to avoid shuffling their contents.
    content_digest = expr(
        f"unhex(sha2(to_json(array({', '.join(POST_FIELDS)})), 256)) AS content"
    )
    versions = decoded.groupBy("id", content_digest).agg(
        count("*").alias("copies"),
        collect_set("msg_partition").alias("seen_in"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    # The max and min digests at the latest timestamp differ if and only if multiple versions share that timestamp.
    is_ambiguous = "max(struct(last_seen, content)).content != min(struct(-unix_micros(last_seen), content)).content"
    return (
        versions.selectExpr("*", "posexplode(seen_in) AS (nth, msg_partition)")
        .groupBy("id")
        .agg(
            expr("sum(IF(nth = 0, copies, 0)) AS messages"),
            expr("count_if(nth = 0) AS versions"),
            expr("bigint(size(collect_set(msg_partition))) AS partitions"),
            expr("min(first_seen) AS first_time"),
            expr("max(last_seen) AS last_time"),
            expr(f"{is_ambiguous} AS ambiguous"),
        )
        .filter("messages >= 2")
    )


def get_latest_schemas(registry: DataFrame) -> DataFrame:
    """Return the latest schema version and the version count for each subject."""
    return registry.groupBy("subject").agg(
        F.max("version").alias("version"),
        max_by("schema_id", "version").alias("schema_id"),
        max_by("schema_text", "version").alias("schema_text"),
        count("*").alias("versions"),
    )


def summarize_schema_usage(
    messages: DataFrame, registry: DataFrame, subject: str = POST_SUBJECT
) -> DataFrame:
    """Summarize the schema ids in message headers, classifying each as current, outdated or unknown to the subject."""
    usage = (
        messages.filter(frames.is_framed("msg_value"))
        .groupBy(frames.schema_id("msg_value").alias("schema_id"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
        )
    )
    registered_schemas = (
        registry.filter(col("subject") == subject)
        .groupBy("subject", "schema_id")
        .agg(F.max("version").alias("version"))
        .select(
            "schema_id",
            "version",
            F.max("version").over(Window.partitionBy("subject")).alias("newest"),
        )
    )
    return usage.join(registered_schemas, "schema_id", "left").selectExpr(
        "* EXCEPT (newest)",
        "CASE WHEN version IS NULL THEN 'unknown' WHEN version = newest THEN 'current' ELSE 'outdated' END AS status",
    )
