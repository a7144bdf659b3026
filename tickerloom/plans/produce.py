"""Producer job that publishes polled posts to the message topic."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, length, lit

from tickerloom.operators.messages import encode_posts
from tickerloom.operators.posts import polled_posts
from tickerloom.operators.topic_audit import POST_SUBJECT
from tickerloom.runtime import materialize
from tickerloom.sources.store import Store
from tickerloom.sources.tables import FORUM_POSTS, SCHEMA_VERSIONS
from tickerloom.sources.topic import PARTITIONS, open_topic

log = logging.getLogger(__name__)

_FILE_IDENTITY = ("file_path", "file_size", "file_modification_time")
_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def produce_posts(
    spark: SparkSession,
    *,
    posts: str,
    registry: str,
    topic: str,
    forums: Sequence[str] | None = None,
    time_filter: str = "day",
    limit: int | None = None,
    subject: str = POST_SUBJECT,
    max_message_bytes: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish each poll's recent posts to the topic, and return delivered and failed message counts per partition.

    Messages carry the id of the subject's latest schema. All messages fail if the subject isn't registered, and
    any message larger than ``max_message_bytes`` fails. A file topic never receives the same fetch twice.
    With a ``store``, sent input files are tracked. Only new and modified files are then read, regardless of the
    age of their rows, and ``limit`` applies within those files.
    """
    target_topic = open_topic(spark, topic)
    target_topic.create()
    schema_versions = SCHEMA_VERSIONS.read(spark, registry).filter(
        col("subject") == subject
    )
    latest_schema = schema_versions.orderBy(desc("version")).first()

    # List files before opening the table, so a file that arrives in between isn't marked as sent.
    input_files = _list_data_files(spark, posts) if store else None
    fetches = FORUM_POSTS.read(spark, posts)
    if store:
        sent_files = Store(spark, store).table(
            "sent_files", _FILE_IDENTITY, _FILE_SCHEMA
        )
        new_files = materialize(input_files.subtract(sent_files.read()))
        fetches = fetches.filter(
            col("_metadata.file_path").isin(
                [file.file_path for file in new_files.collect()]
            )
        )

    recent_posts = polled_posts(fetches, forums, time_filter, limit)
    messages = encode_posts(
        recent_posts, latest_schema.schema_id if latest_schema else 0, PARTITIONS
    )
    is_sendable = lit(latest_schema is not None)
    if max_message_bytes is not None:
        is_sendable &= length("msg_value") <= max_message_bytes
    delivered = target_topic.send(messages.filter(is_sendable))
    if store and latest_schema:
        sent_files.upsert(new_files)

    report = (
        delivered.selectExpr("msg_partition", "true AS sent")
        .union(messages.filter(~is_sendable).selectExpr("msg_partition", "false"))
        .groupBy("msg_partition")
        .agg(expr("count_if(sent) AS delivered"), expr("count_if(NOT sent) AS failed"))
    )
    for partition_counts in sorted(report.collect()):
        log.info("Partition %d: %d messages delivered, %d failed", *partition_counts)
    return report


def _list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Return each data file's path, size and modification time. Content isn't selected, so no file is opened."""
    data_files = spark.read.format("binaryFile").load(location)
    return data_files.select(
        *(col("_metadata")[name].alias(name) for name in _FILE_IDENTITY)
    )
