"""Tests for decoding messages with the schema registry. The schemas and malformed messages are synthetic."""

import json

import pytest

from tests.building import make_message_row, encode_varint, write_tables
from tests.comparing import assert_same_rows
from tickerloom.operators.messages import MESSAGE_KEY, POST_FIELDS
from tickerloom.plans.decode import decode_by_registry
from tickerloom.queries.topic import topic_decode, topic_registry_decode
from tickerloom.sources.tables import POST_LOG, SCHEMA_VERSIONS


def record(*fields):
    field_defs = [
        {"type": "string"} | ({"name": field} if isinstance(field, str) else field)
        for field in fields
    ]
    return json.dumps({"type": "record", "name": "post", "fields": field_defs})


def encode_message(schema_id, *field_values):
    return (
        b"\0"
        + schema_id.to_bytes(4, "big")
        + b"".join(encode_varint(2 * len(value)) + value for value in field_values)
    )


@pytest.fixture
def decode(cluster_like, store, tmp_path):
    schemas = [
        (7, record("replaced")),
        (7, record("a", "gone", "b")),
        (
            8,
            record(
                "b",
                {"name": "new", "default": "usual"},
                "a",
                {"name": "A", "default": 5},
            ),
        ),
        *(
            (9, schema_text)
            for schema_text in (
                "{",
                "[]",
                "3",
                record(),
                record("a", "a"),
                record({"name": "n", "type": "int"}),
            )
        ),
    ]
    payloads = [
        encode_message(7, b"a0", b"x", b""),
        encode_message(8, b"b1", b"", "é".encode(), b"A1"),
        encode_message(9, b"b2", b"n2", b"a2", b"A2"),
        encode_message(7, b"too", b"many", b"strings", b"here"),
        encode_message(7, b"\xff", b"", b""),
        b"\0\0",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "data",
        post_log=[
            make_message_row(0, offset, "2024-01-01", payload)
            for offset, payload in enumerate(payloads)
        ],
        schema_versions=[
            {
                "subject": "post_log-value",
                "version": version,
                "schema_id": schema_id,
                "schema_text": schema_text,
            }
            for version, (schema_id, schema_text) in enumerate(schemas, 1)
        ],
    )
    locations = {
        "topic": POST_LOG.location(data_dir),
        "registry": SCHEMA_VERSIONS.location(data_dir),
    }
    return lambda **options: decode_by_registry(
        cluster_like, **locations, store=store.location, **options
    )


def test_fields_are_matched_by_name_across_versions(decode, store):
    actual = {}
    for row in decode().orderBy("ordinal").collect():
        actual.setdefault((row.msg_offset, row.version), []).append(
            (row.field, row.value)
        )
    assert actual == {
        (0, 2): [("b", ""), ("new", "usual"), ("a", "a0"), ("A", None)],
        (1, 3): [("b", "b1"), ("new", ""), ("a", "é"), ("A", "A1")],
        (2, 3): [("b", "b2"), ("new", "n2"), ("a", "a2"), ("A", "A2")],
    }
    rejected_rows = (
        store.table("undecodable_messages", MESSAGE_KEY)
        .read()
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.reason for row in rejected_rows] == [
        "bad_body",
        "bad_body",
        "short_frame",
        "tombstone",
    ]
    assert rejected_rows[2].msg_value == b"\0\0"


def test_respects_start_offset_and_returns_no_rows_for_unknown_subject(decode):
    assert {row.msg_offset for row in decode(start={0: 2}).collect()} == {2}
    assert decode(subject="unregistered").count() == 0


def test_registry_decoding_matches_fixed_schema_on_sample_topic(spark, sample_dir):
    fixed_schema_df = topic_decode(spark, sample_dir)
    registry_decoded_df = topic_registry_decode(spark, sample_dir).join(
        fixed_schema_df, list(MESSAGE_KEY), "left_semi"
    )
    expected_df = fixed_schema_df.unpivot(
        list(MESSAGE_KEY), list(POST_FIELDS), "field", "value"
    )
    assert_same_rows(
        registry_decoded_df.select(*expected_df.columns).toArrow(),
        expected_df.toArrow(),
    )
