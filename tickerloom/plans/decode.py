"""Decode a topic using its registered schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, when

from tickerloom.operators.messages import MESSAGE_KEY
from tickerloom.operators.registry import (
    decode_with_schemas,
    load_string_record_schemas,
)
from tickerloom.operators.topic_audit import POST_SUBJECT
from tickerloom.runtime import materialize
from tickerloom.sources.store import Store
from tickerloom.sources.tables import POST_LOG, SCHEMA_VERSIONS
from tickerloom.sources.topic import Offsets, open_topic


def decode_by_registry(
    spark: SparkSession,
    *,
    topic: str,
    registry: str,
    store: str,
    subject: str = POST_SUBJECT,
    start: Offsets | None = None,
) -> DataFrame:
    """Return one row per valid message and field of the subject's latest schema.

    ``start`` sets per-partition starting offsets (``0=120,3=7`` on the command line); other partitions are read
    from the earliest offset. Invalid messages are upserted into the ``undecodable_messages`` table with a reason.
    """
    schemas = load_string_record_schemas(SCHEMA_VERSIONS.read(spark, registry), subject)
    decoded = decode_with_schemas(open_topic(spark, topic).read(start), schemas)
    decoded = materialize(
        decoded.withColumn(
            "msg_value", when(col("reason").isNotNull(), col("msg_value"))
        )
    )
    dead_letter_table = Store(spark, store).table(
        "undecodable_messages", MESSAGE_KEY, f"{POST_LOG.schema}, reason string"
    )
    dead_letter_table.upsert(decoded.filter("reason IS NOT NULL"))
    field_names = lit(list(schemas[-1].defaults) if schemas else []).cast(
        "array<string>"
    )
    return (
        decoded.filter("reason IS NULL")
        .select(*MESSAGE_KEY, "version", posexplode("values").alias("place", "value"))
        .withColumns({"field": field_names[col("place")], "ordinal": col("place") + 1})
        .select(*MESSAGE_KEY, "field", "ordinal", "version", "value")
    )
