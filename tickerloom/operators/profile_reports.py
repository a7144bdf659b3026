"""Profile reports: schema drift, field change history and sector comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit

from tickerloom.functions.dates import DAY_MICROS
from tickerloom.operators.keyed import with_sums_before
from tickerloom.operators.profiles import (
    HAS_VALUE,
    RECORD_ORDER,
    get_field_value,
    filter_fields,
)
from tickerloom.operators.versions import VersionHistoryBuilder
from tickerloom.runtime import materialize

UNKNOWN_SECTOR = "Unknown"
VERSIONED_FIELDS = ("shortName", "sector", "industry", "recommendationKey")


def detect_schema_drift(fields: DataFrame, threshold_days: int = 60) -> DataFrame:
    """Report coverage and value type counts per kind and field, flagging fields that were added or removed."""
    # Every accepted record has a quoteType, so the min and max over a kind's fields equal those over its records.
    kind_window = "OVER (PARTITION BY kind)"
    threshold_micros = threshold_days * DAY_MICROS
    return (
        fields.groupBy("kind", "field")
        .agg(
            count("*").alias("records"),
            count("num_value").alias("numbers"),
            count("text_value").alias("texts"),
            count("date_value").alias("dates"),
            expr(f"count_if(NOT {HAS_VALUE}) AS nulls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .selectExpr(
            "* EXCEPT (first_seen, last_seen)",
            f"records / max(records) {kind_window} AS coverage",
            "first_seen",
            "last_seen",
            f"unix_micros(first_seen) - unix_micros(min(first_seen) {kind_window}) > {threshold_micros} AS is_new",
            f"unix_micros(max(last_seen) {kind_window}) - unix_micros(last_seen) > {threshold_micros} AS is_gone",
        )
    )


def build_change_history(
    fields: DataFrame, field_names: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of the given text fields for each stock."""
    values = filter_fields(fields, "stock", field_names).selectExpr(
        "symbol", "field", *RECORD_ORDER, "text_value AS value"
    )
    versions = VersionHistoryBuilder(
        key=["symbol", "field"], order=RECORD_ORDER, tracked=["value"]
    )(materialize(values))
    return versions.selectExpr(
        "symbol",
        "field",
        "version",
        "value",
        "valid_from",
        "valid_to",
        "observations AS records",
    )


def compare_sectors(current_fields: DataFrame) -> DataFrame:
    """Return each sector's stock count, total market cap, median P/E, cap-weighted dividend yield and largest stock."""
    stocks = materialize(
        # Include quoteType to retain stocks that have none of the other fields.
        filter_fields(
            current_fields,
            "stock",
            ["quoteType", "sector", "marketCap", "trailingPE", "dividendYield"],
        )
        .groupBy("symbol")
        .agg(
            get_field_value("sector", "text_value").alias("sector"),
            get_field_value("marketCap", "IF(num_value > 0, num_value, NULL)").alias(
                "cap"
            ),
            get_field_value("trailingPE", "IF(num_value > 0, num_value, NULL)").alias(
                "pe"
            ),
            get_field_value("dividendYield", "num_value").alias("dividend"),
        )
        .fillna({"sector": UNKNOWN_SECTOR})
    )
    totals = stocks.groupBy("sector").agg(
        count("*").alias("stocks"),
        F.sum("cap").alias("market_cap"),
        expr(
            "sum(dividend * cap) / sum(cap) FILTER (WHERE dividend IS NOT NULL) AS dividend_yield"
        ),
        expr(
            "(min(struct(-cap, symbol)) FILTER (WHERE cap IS NOT NULL)).symbol AS largest"
        ),
        count("pe").alias("valued"),
    )
    # Compute the median by rank: Spark's built-in exact median would collect all of a sector's values in one task.
    stocks_with_pe = stocks.filter("pe IS NOT NULL").select("sector", "pe", "symbol")
    medians = (
        with_sums_before(stocks_with_pe, ["sector"], ["pe", "symbol"], place=lit(1))
        .join(totals.select("sector", "valued"), "sector")
        .filter("place IN ((valued - 1) DIV 2, valued DIV 2)")
        .groupBy("sector")
        .agg(avg("pe").alias("median_pe"))
    )
    return totals.join(medians, "sector", "left").select(
        "sector", "stocks", "market_cap", "median_pe", "dividend_yield", "largest"
    )
