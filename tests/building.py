"""Helpers for building small input tables. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.messages import POST_FIELDS
from tickerloom.sources.tables import INPUT_TABLES, InputTable

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def generate_weekdays(start_date: date, count: int) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start_date``."""
    days = (start_date + timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def make_arrow_table(table: InputTable, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling missing columns with null."""
    columns = (column.split() for column in table.schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(
    spark: SparkSession, table: InputTable, rows: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame with the input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_rows(table: InputTable, rows: Sequence[Mapping], table_dir: Path) -> str:
    """Append the rows to ``table_dir`` as a new Parquet file and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(table_dir)


def write_tables(data_dir: Path, files: int = 1, **rows: Sequence[Mapping]) -> str:
    """Write each input table as ``files`` Parquet files and return ``data_dir``. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        for part in range(files):
            write_rows(
                table,
                rows.get(table.name, [])[part::files],
                Path(table.location(str(data_dir))),
            )
    return str(data_dir)


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def make_post_row(
    post_id: str,
    fetched: str = "2024-03-01 12:00",
    created: str = "2024-03-01 09:00",
    **columns,
) -> dict:
    """Build a ``forum_posts`` row."""
    return {
        "id": post_id,
        "fetched_at": at(fetched),
        "created_utc": at(created),
        "forum": "tavern",
        **columns,
    }


def make_bar_row(
    ticker: str, day: date, close: float | None, fetched: str = "2024-11-01", **columns
) -> dict:
    """Build a ``price_bars`` row with open, high and low derived from ``close``."""
    prices = (
        {} if close is None else {"open": close, "high": close + 1, "low": close - 1}
    )
    return {
        "ticker": ticker,
        "date": day,
        "close": close,
        "volume": 100.0,
        "fetched_at": at(fetched),
        **prices,
        **columns,
    }


def encode_varint(value: int) -> bytes:
    """Encode a non-negative integer as a minimal-length varint."""
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_post(schema_id: int = 9, **fields: str | bytes) -> bytes:
    """Serialize a post as a framed message. Missing fields default to the string ``"None"``."""
    values = (fields.get(name, "None") for name in POST_FIELDS)
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return (
        b"\0"
        + schema_id.to_bytes(4, "big")
        + b"".join(encode_varint(2 * len(value)) + value for value in encoded)
    )


def make_message_row(
    partition: int, offset: int, timestamp: str, value: bytes | None
) -> dict:
    """Build a ``post_log`` row."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": at(timestamp),
        "msg_key": b"key",
        "msg_value": value,
    }
