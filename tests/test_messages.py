"""Tests for the wire format, topic producer and Kafka column mapping. All messages are synthetic."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

from tests.building import (
    at,
    make_post_row,
    make_dataframe,
    make_message_row,
    encode_post,
    collect_dicts,
    write_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tickerloom.operators.messages import (
    POST_FIELDS,
    decode_messages,
    encode_posts,
    validate_messages,
    parse_post_fields,
)
from tickerloom.plans.produce import produce_posts
from tickerloom.queries.jobs import posts_produce_job
from tickerloom.sources.tables import FORUM_POSTS, POST_LOG, SCHEMA_VERSIONS
from tickerloom.sources.topic import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)

REGISTRY = [
    {
        "subject": "post_log-value",
        "version": 1,
        "schema_id": 2**32 + 9,
        "schema_text": "{}",
    }
]


def reference_decode(payload):
    if len(payload) < 5 or payload[0] != 0:
        return None
    remaining, fields = payload[5:], []
    for _ in POST_FIELDS:
        varint_size = next(
            (index + 1 for index, byte in enumerate(remaining[:10]) if byte < 128), 0
        )
        zigzag = sum(
            byte % 128 * 128**index
            for index, byte in enumerate(remaining[:varint_size])
        )
        if not varint_size or zigzag % 2 or varint_size + zigzag // 2 > len(remaining):
            return None
        field, remaining = (
            remaining[varint_size : varint_size + zigzag // 2],
            remaining[varint_size + zigzag // 2 :],
        )
        if field.decode(errors="ignore").encode() != field:
            return None
        fields.append(field.decode())
    return fields if fields[0] and not remaining else None


def test_decoding_matches_reference_on_fuzzed_messages(cluster_like):
    rng, payloads = Random(1), []
    for _ in range(3000):
        payload = bytearray(
            encode_post(id="é1", title="x" * rng.choice([0, 63, 64, 200]))
        )
        position = rng.randrange(len(payload))
        payload[position : position + rng.randint(0, 1)] = rng.randbytes(
            rng.randint(0, 1)
        )
        payloads.append(bytes(payload))
    log_df = make_dataframe(
        cluster_like,
        POST_LOG,
        [
            make_message_row(0, n, "2024-01-01", payload)
            for n, payload in enumerate(payloads)
        ],
    )
    decoded = {
        row["msg_offset"]: [row[name] for name in POST_FIELDS]
        for row in collect_dicts(decode_messages(log_df))
    }
    assert decoded == {
        n: fields
        for n, payload in enumerate(payloads)
        if (fields := reference_decode(payload))
    }
    assert 500 < len(decoded) < 2500


def test_validation_handles_tombstone_only_batch(spark):
    log_df = make_dataframe(
        spark, POST_LOG, [make_message_row(0, 0, "2024-01-01", None)]
    )
    assert [row.reason for row in validate_messages(log_df).collect()] == ["tombstone"]


def test_round_trip_at_varint_length_boundaries(spark):
    sizes = [0, 63, 64, 8191, 8192, 2**20 - 1, 2**20]
    fetches_df = make_dataframe(
        spark,
        FORUM_POSTS,
        [make_post_row(str(size), selftext="x" * size, score=-5) for size in sizes],
    )
    messages_df = encode_posts(fetches_df, schema_id=7, partitions=5).selectExpr(
        "* EXCEPT (id)", "0 AS msg_offset"
    )
    posts = collect_dicts(parse_post_fields(decode_messages(messages_df)))
    assert sorted(len(post["selftext"]) for post in posts) == sizes
    assert {
        (post["schema_id"], post["score"], post["num_comments"], post["created_utc"])
        for post in posts
    } == {(7, -5, None, at("2024-03-01 09:00"))}


def test_produced_messages_match_reference_encoding(cluster_like, odd_dir):
    expected = {}
    for row in generate_edge_case_tables()["forum_posts"]:
        if (
            timedelta(0)
            <= row["fetched_at"] - row["created_utc"]
            <= timedelta(hours=24)
        ):
            fields = {name: str(row.get(name)) for name in POST_FIELDS}
            fields["created_utc"] = f"{math.floor(row['created_utc'].timestamp())}.0"
            expected[row["id"], row["fetched_at"]] = (
                fields["author"].encode(),
                encode_post(9, **fields),
            )

    produced = collect_dicts(posts_produce_job(cluster_like, odd_dir))
    assert len(produced) == len(expected)
    assert {
        (row["id"], row["fetched_at"]): (row["msg_key"], row["msg_value"])
        for row in produced
    } == expected
    assert len({(row["msg_key"], row["msg_partition"]) for row in produced}) == len(
        {row["msg_key"] for row in produced}
    )
    offsets_by_partition = defaultdict(list)
    for row in sorted(produced, key=lambda row: (row["fetched_at"], row["msg_offset"])):
        offsets_by_partition[row["msg_partition"]].append(row["msg_offset"])
    assert offsets_by_partition.keys() <= set(range(5))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def _produce(spark, base_dir, fetches, registry=REGISTRY, **options):
    report_df = produce_posts(
        spark,
        posts=write_rows(FORUM_POSTS, fetches, base_dir / "posts"),
        registry=write_rows(SCHEMA_VERSIONS, registry, base_dir / "registry"),
        topic=str(base_dir / "topic"),
        **options,
    )
    return tuple(
        report_df.selectExpr("nvl(sum(delivered), 0)", "nvl(sum(failed), 0)").first()
    )


def _read_sent_offsets(spark, base_dir):
    return {
        row.id: row.msg_offset
        for row in FileTopic(spark, str(base_dir / "topic")).read_with_posts().collect()
    }


def test_producer_rerun_appends_only_new_fetches_with_contiguous_offsets(
    spark, tmp_path
):
    assert _produce(spark, tmp_path, [make_post_row("a"), make_post_row("b")]) == (2, 0)
    assert _produce(spark, tmp_path, [make_post_row("c")], registry=[]) == (1, 0)
    assert _read_sent_offsets(spark, tmp_path) == {"a": 0, "b": 1, "c": 2}


def test_new_offsets_start_after_max_restored_offset_across_partitions(spark, tmp_path):
    restored = [
        make_message_row(
            partition, 40 + partition, "2024-03-01 12:00", encode_post(id="a")
        )
        for partition in range(6)
    ]
    FileTopic(spark, str(tmp_path / "topic")).restore(
        make_dataframe(spark, POST_LOG, restored)
    )
    _produce(spark, tmp_path, [make_post_row("a")])
    assert _read_sent_offsets(spark, tmp_path)["a"] == 46


def test_producer_applies_forum_and_time_filters_and_count_and_size_limits(
    spark, tmp_path
):
    fetches = [
        make_post_row("best", score=9, created="2024-02-25"),
        make_post_row("huge", score=8, selftext="x" * 500),
        make_post_row("third", score=7),
        make_post_row("too old", score=99, created="2024-02-01"),
        make_post_row("elsewhere", score=99, forum="other"),
    ]
    options = {
        "forums": ["tavern"],
        "time_filter": "week",
        "limit": 2,
        "max_message_bytes": 400,
    }
    assert _produce(spark, tmp_path, fetches * 2, **options) == (1, 1)
    assert _read_sent_offsets(spark, tmp_path) == {"best": 0}


def test_producer_sends_nothing_without_registered_schema(spark, tmp_path):
    assert _produce(spark, tmp_path, [make_post_row("a")], registry=[]) == (0, 1)
    assert _read_sent_offsets(spark, tmp_path) == {}


def test_kafka_uri_parsing_and_column_mapping(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/posts") == KafkaTopic(
        spark, "one:9092,two:9092", "posts"
    )
    fetches_df = make_dataframe(
        spark,
        FORUM_POSTS,
        [
            make_post_row("a", "2024-03-01 18:00", title="new"),
            make_post_row("a", title="old"),
        ],
    )
    kafka_df = to_kafka(encode_posts(fetches_df, 9, 5)).selectExpr(
        "*", "0L AS offset", "now() AS timestamp"
    )
    log_df = from_kafka(kafka_df)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in log_df.dtypes) == POST_LOG.schema
    )
    assert [row.title for row in decode_messages(log_df).collect()] == ["old", "new"]
