"""Parse the quote service's raw price history replies into bars and classify failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    from_json,
    posexplode,
    when,
)

from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.bars import BAR_KEY, BAR_VALUE_COLUMNS
from tickerloom.operators.keyed import latest_per_key

_ARRAY_FIELDS = ("time", *BAR_VALUE_COLUMNS)
# Parse numbers as strings first so that one invalid element doesn't null out the whole array.
_BODY_SCHEMA = (
    ", ".join(f"{name} array<string>" for name in _ARRAY_FIELDS) + ", broken string"
)
# Exclusive upper bound: the first second after the year 9999.
_EPOCH_SECONDS_LIMIT = 253_402_300_800


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add the parsed ``history`` and a ``problem`` column with the failure reason, or null for valid replies."""
    has_length_mismatch = " OR ".join(
        f"NOT array_size(history.{name}) <=> array_size(history.time)"
        for name in BAR_VALUE_COLUMNS
    )
    history = from_json("body", _BODY_SCHEMA, {"columnNameOfCorruptRecord": "broken"})
    return replies.withColumn("history", history).selectExpr(
        "* EXCEPT (body)",
        f"""CASE WHEN status IS NULL THEN 'timeout'
                 WHEN status != 200 THEN 'http_' || status
                 WHEN history IS NULL OR history.broken IS NOT NULL THEN 'malformed'
                 WHEN nvl(array_size(history.time), 0) = 0 THEN 'no_bars'
                 WHEN {has_length_mismatch} THEN 'ragged' END AS problem""",
    )


def extract_latest_bars(replies: DataFrame) -> DataFrame:
    """Return the latest bar per ticker and UTC date from the valid replies, in the ``price_bars`` schema.

    Duplicate dates within a reply are resolved by latest time, then by last array position. Values that aren't
    finite numbers become null, and bars without a valid time are dropped.
    """
    entries = posexplode(
        when(
            col("problem").isNull(),
            arrays_zip(*(f"history.{name}" for name in _ARRAY_FIELDS)),
        )
    )
    bars = (
        validate_replies(replies)
        .select("ticker", "requested_at", "request_id", entries.alias("place", "entry"))
        .withColumns(
            {name: col("entry")[name].try_cast("double") for name in _ARRAY_FIELDS}
        )
        .filter(f"time >= 0 AND time < {_EPOCH_SECONDS_LIMIT}")
        .withColumn("date", expr("date_from_unix_date(int(time / 86400))"))
    )
    return latest_per_key(
        bars, BAR_KEY, ["requested_at", "request_id", "time", "place"]
    ).select(
        *BAR_KEY,
        *(finite_or_null(name).alias(name) for name in BAR_VALUE_COLUMNS),
        col("requested_at").alias("fetched_at"),
    )


def summarize_reply_outcomes(replies: DataFrame) -> DataFrame:
    """Summarize each ticker's total, failed and throttled requests, last success time and latest request's error."""
    requests = (
        validate_replies(replies)
        .select("ticker", "requested_at", "request_id", "problem")
        .distinct()
    )
    return requests.groupBy("ticker").agg(
        count("*").alias("requests"),
        count("problem").alias("failed"),
        expr("count_if(problem = 'http_429') AS throttled"),
        expr("max(requested_at) FILTER (WHERE problem IS NULL) AS last_success"),
        expr("max_by(problem, struct(requested_at, request_id)) AS last_problem"),
    )
