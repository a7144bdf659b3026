"""Message topics backed by a directory of Parquet segments or by Kafka (``kafka://servers/topic``)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, expr, lit, timestamp_micros

from tickerloom.operators.keyed import with_sums_before
from tickerloom.operators.messages import NULL_PLACEHOLDER
from tickerloom.runtime import materialize
from tickerloom.sources import files
from tickerloom.sources.tables import POST_LOG

PARTITIONS = 5
KAFKA_SCHEME = "kafka://"
# Sentinel for a partition's earliest offset in Spark's Kafka source.
_EARLIEST = -2

# Maps each topic partition to the next offset to read.
Offsets = Mapping[int, int]


def build_offset_filter(offsets: Offsets) -> Column:
    """Build a filter for messages at or after ``offsets``. Unlisted partitions are read in full.

    Uses simple comparisons so that predicate pushdown skips segments that were already consumed.
    """
    bounds = [
        f"(msg_partition != {partition} OR msg_offset >= {offset}L)"
        for partition, offset in offsets.items()
    ]
    return expr(" AND ".join(bounds) or "true")


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic log. Segments written by ``send`` also store each message's post id."""

    spark: SparkSession
    location: str

    def create(self) -> None:
        """Create an empty topic if it does not exist."""
        if not files.exists(self.spark, self.location):
            files.make_folder(self.spark, self.location)

    def read(self, start: Offsets | None = None) -> DataFrame:
        """Read messages from the ``start`` offsets, defaulting to the earliest offset of each partition."""
        return (
            self.read_with_posts().filter(build_offset_filter(start or {})).drop("id")
        )

    def read_with_posts(self) -> DataFrame:
        """Read all messages, including the post ``id`` for those written by ``send``."""
        reader = self.spark.read.schema(f"{POST_LOG.schema}, id string").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.location)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages, at most ``batch_size`` files per micro-batch."""
        return POST_LOG.stream(self.spark, self.location, batch_size)

    def restore(self, messages_df: DataFrame) -> None:
        """Append messages that already have partitions and offsets, such as a copy of another log."""
        self._add_segment(messages_df)

    def send(self, messages_df: DataFrame) -> DataFrame:
        """Append and return messages not yet in the topic. Expects ``id`` and all log columns except the offset.

        Offsets are computed from ids and timestamps only. Payloads are joined back once at the end, and aren't
        shuffled if already partitioned by id and time. Null ids are stored as ``NULL_PLACEHOLDER``, matching
        the encoded message.
        """
        log_df, base_offsets, join_keys = (
            self.read_with_posts(),
            [0] * PARTITIONS,
            ["id", "msg_time"],
        )
        keys_df = materialize(messages_df.select(*join_keys, "msg_partition"))
        min_time, has_null_id = keys_df.selectExpr(
            "nvl(unix_micros(min(msg_time)), 0)", "bool_or(id IS NULL)"
        ).first()
        # Fill nulls only when needed: it changes the join key, which forces another shuffle of the payloads.
        if has_null_id:
            messages_df = messages_df.fillna(NULL_PLACEHOLDER, "id")
            keys_df = keys_df.fillna(NULL_PLACEHOLDER, "id")
        if log_df.inputFiles():
            overlap_filter = col("id").isNotNull() & (
                col("msg_time") >= timestamp_micros(lit(min_time))
            )
            base_offsets, may_have_duplicates = log_df.select(
                _next_offsets(), bool_or(overlap_filter)
            ).first()
            if may_have_duplicates:
                keys_df = keys_df.join(
                    log_df.filter(overlap_filter), join_keys, "left_anti"
                )
        numbered_df = with_sums_before(
            keys_df, ["msg_partition"], ["msg_time", "id"], earlier=lit(1)
        )
        base_offset_expr = f"array({', '.join(f'{offset}L' for offset in base_offsets)})[msg_partition]"
        offsets_df = numbered_df.selectExpr(
            *join_keys, f"{base_offset_expr} + earlier AS msg_offset"
        )
        return self._add_segment(messages_df.join(offsets_df, join_keys))

    def _add_segment(self, messages_df: DataFrame) -> DataFrame:
        # Stage under an underscore prefix, which readers ignore, so the segment is published atomically.
        name = f"segment-{uuid.uuid4().hex}"
        messages_df.sortWithinPartitions("msg_partition", "msg_offset").write.parquet(
            f"{self.location}/_{name}"
        )
        files.publish(self.spark, f"{self.location}/_{name}", f"{self.location}/{name}")
        return self.spark.read.schema(messages_df.schema).parquet(
            f"{self.location}/{name}"
        )


def _next_offsets() -> Column:
    """Build an aggregate expression for the next offset of each partition.

    The offset follows both the partition's own messages and the restored messages of all partitions, so a new
    message wins a timestamp tie against a restored one for the same post, even across partitions.
    """
    max_offsets = (
        f"max(msg_offset) FILTER (WHERE msg_partition = {n} OR id IS NULL)"
        for n in range(PARTITIONS)
    )
    return array(*(expr(f"nvl({offset} + 1, 0)") for offset in max_offsets))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    servers: str
    name: str

    def create(self) -> None:
        """No-op: topics are created on the broker."""

    def read(self, start: Offsets | None = None) -> DataFrame:
        """Read messages from the ``start`` offsets, defaulting to the earliest offset of each partition."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options(start)).load()
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages, at most ``batch_size`` per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(
            (
                reader.option("maxOffsetsPerTrigger", batch_size)
                if batch_size
                else reader
            ).load()
        )

    def send(self, messages_df: DataFrame) -> DataFrame:
        """Publish messages with at-least-once delivery and return them. Raises if delivery fails."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka(messages_df).write.format("kafka").options(**options).save()
        return messages_df

    def read_options(self, start: Offsets | None = None) -> dict[str, str]:
        """Build options for Spark's Kafka source, which requires starting offsets for all partitions or none."""
        offsets = (
            json.dumps(
                {self.name: {**dict.fromkeys(range(PARTITIONS), _EARLIEST), **start}}
            )
            if start
            else None
        )
        subscription = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return subscription | {"startingOffsets": offsets or "earliest"}


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map Kafka source records to the topic log schema."""
    return records_df.selectExpr(
        "partition AS msg_partition",
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema.

    The sink assigns its own timestamps, so all versions of a post are sent by a single task, oldest first.
    """
    return (
        messages_df.repartition("id")
        .sortWithinPartitions("msg_time")
        .selectExpr(
            "msg_partition AS partition", "msg_key AS key", "msg_value AS value"
        )
    )


def open_topic(spark: SparkSession, location: str) -> FileTopic | KafkaTopic:
    """Return the topic for a file path or a ``kafka://host:port[,host:port]/topic`` URI."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopic(spark, servers, name)
    return FileTopic(spark, location)
