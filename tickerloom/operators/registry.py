"""Decode messages by schema registry field names, supporting added, removed and reordered fields."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    when,
    zeroifnull,
    zip_with,
)

from tickerloom.functions import frames
from tickerloom.operators.messages import FRAME_ERROR_CASES

# A subject's schema versions are inlined in the query plan. Exceeding this limit raises an error.
MAX_VERSIONS = 100_000


class RecordSchema(NamedTuple):
    """One version of a string-only record schema. ``defaults`` maps each field, in order, to its default or None."""

    version: int
    schema_id: int
    defaults: dict[str, str | None]


def load_string_record_schemas(registry: DataFrame, subject: str) -> list[RecordSchema]:
    """Load the subject's schemas that are Avro records of uniquely named string fields, oldest first."""
    rows = (
        registry.filter(col("subject") == subject)
        .orderBy("version")
        .take(MAX_VERSIONS + 1)
    )
    if len(rows) > MAX_VERSIONS:
        raise ValueError(f"Subject {subject!r} has more than {MAX_VERSIONS} versions.")
    return [
        RecordSchema(row.version, row.schema_id, fields)
        for row in rows
        if (fields := _parse_field_defaults(row.schema_text))
    ]


def _parse_field_defaults(schema_text: str) -> dict[str, str | None]:
    try:
        record = json.loads(schema_text)
        string_fields = [
            field
            for field in record["fields"]
            if field["type"] == "string" and isinstance(field["name"], str)
        ]
        defaults = {field["name"]: field.get("default") for field in string_fields}
        is_supported = record["type"] == "record" and len(defaults) == len(
            record["fields"]
        )
    except (ValueError, KeyError, TypeError):
        return {}
    return (
        {
            name: value if isinstance(value, str) else None
            for name, value in defaults.items()
        }
        if is_supported
        else {}
    )


def decode_with_schemas(
    messages: DataFrame, schemas: Sequence[RecordSchema]
) -> DataFrame:
    """Add each message's writer schema ``version``, its decoded ``values``, and a ``reason`` if it is invalid.

    A message is decoded with the last schema matching the id in its frame, falling back to the latest schema.
    Values are mapped by name to the latest schema's fields; missing fields take their defaults.
    """
    defaults = schemas[-1].defaults if schemas else {}

    def build_layout(schema: RecordSchema) -> dict:
        positions = {name: position for position, name in enumerate(schema.defaults)}
        return {
            "version": schema.version,
            "strings": len(positions),
            "places": list(map(positions.get, defaults)),
        }

    layouts_by_id = {schema.schema_id: build_layout(schema) for schema in schemas}
    layouts_by_id["newest"] = build_layout(schemas[-1]) if schemas else None
    layouts = from_json(
        lit(json.dumps(layouts_by_id)),
        "map<string, struct<version int, strings int, places array<int>>>",
    )
    frame_schema_id = when(
        frames.is_framed("msg_value"), frames.schema_id("msg_value")
    ).cast("string")
    with_layout = messages.withColumn(
        "_layout", coalesce(layouts[frame_schema_id], layouts["newest"])
    )
    values = zip_with(
        "_layout.places",
        from_json(lit(json.dumps(list(defaults.values()))), "array<string>"),
        lambda position, default: coalesce(get("strings", position), default),
    )
    return frames.with_decoded_string_array(
        with_layout, "msg_value", zeroifnull("_layout.strings")
    ).select(
        *messages.columns,
        "_layout.version",
        values.alias("values"),
        expr(
            f"CASE WHEN _layout IS NULL THEN 'no_schema' {FRAME_ERROR_CASES} END AS reason"
        ),
    )
