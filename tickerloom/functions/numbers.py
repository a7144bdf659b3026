"""Numeric parsing, cleaning and formatting. Invalid input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, when

from tickerloom.functions.dates import LAST_EPOCH_SECOND


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return expr(f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END")


def parse_int(column: str) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing an optional sign and surrounding spaces."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'^ *[+-]?[0-9]+ *\z' THEN try_cast({column} AS int) END"
    )


def parse_epoch(column: str) -> Column:
    """Epoch seconds such as ``1703804400.0`` as a timestamp. The fraction is dropped."""
    seconds = expr(
        rf"try_cast(regexp_extract({column}, r'^ *([0-9]+)(?:\.[0-9]+)? *\z') AS bigint)"
    )
    return when(seconds <= LAST_EPOCH_SECOND, timestamp_seconds(seconds))


def round_to_thousandths(column: str) -> Column:
    """Round to three decimals in floating point, which is far cheaper than ``round``'s decimal conversion.

    Adding zero normalizes negative zero. Values too large for three-decimal precision are left unchanged.
    """
    return expr(
        f"IF(abs({column}) < 1e13, rint({column} * 1000) / 1000 + 0D, {column})"
    )


def format_thousands(column: str) -> Column:
    """Truncate toward zero and format with commas as thousands separators."""
    return expr(f"format_number({column} - {column} % 1, 0)")


def format_percent(column: str) -> Column:
    """Format a percentage with two decimals, or one if the second is zero: ``66.67``, ``62.5``, ``100.0``."""
    return expr(f"string(rint({column} * 100) / 100)")


def correlation(left: str, right: str) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant."""
    return expr(
        f"""CASE WHEN min({left}) < max({left}) AND min({right}) < max({right})
            THEN try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right})) END"""
    )
