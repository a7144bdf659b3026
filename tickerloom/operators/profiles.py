"""Validate, clean and merge company and fund profiles from the quote service's JSON responses.

Fields are added, removed and retyped over time, so profiles are stored in long format: one row per symbol and
field, with a numeric, text or date value. This also distinguishes an explicit null from a missing field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tickerloom.functions.dates import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
from tickerloom.functions.literals import sql_in, sql_string
from tickerloom.functions.numbers import finite_or_null
from tickerloom.operators.keyed import latest_per_key

KINDS = ("stock", "etf")
# Names defined by the quote service: the quote type of each kind, the keys to drop, the key that is
# renamed for storage, and the key that holds epoch seconds.
QUOTE_TYPES = {"stock": "EQUITY", "etf": "ETF"}
DROPPED_KEYS = {
    "stock": ("companyOfficers", "address2", "fax"),
    "etf": ("phone", "trailingPegRatio"),
}
SENT_NAME = "52WeekChange"
STORED_NAME = "WeekChange52"
DATE_FIELD = "exDividendDate"

FIELD_KEY = ("symbol", "kind", "field")
FIELD_VALUES = ("num_value", "text_value", "date_value")
# A symbol's records are applied in this order.
RECORD_ORDER = ("fetched_at", "fetch_id")
HAS_VALUE = (
    "(num_value IS NOT NULL OR text_value IS NOT NULL OR date_value IS NOT NULL)"
)


def _is_dropped(key: str) -> str:
    return (
        "("
        + " OR ".join(
            f"(kind = '{kind}' AND {sql_in(key, DROPPED_KEYS[kind])})" for kind in KINDS
        )
        + ")"
    )


def _with_parsed_record(profiles: DataFrame) -> DataFrame:
    """Parse the response into a ``record`` map, or null unless it is a single JSON object with no duplicate keys."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the response in an
    # array with its own hash as a sentinel, then check that the sentinel is the second element.
    wrapped_json = "try_parse_json(concat('[', info, ',', xxhash64(info), ']'))"
    is_single_value = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(info)"
    record_expr = f"IF({is_single_value}, try_variant_get(_sealed, '$[0]', 'map<string, variant>'), NULL)"
    # The generator blocks predicate pushdown, which would otherwise parse the response again for each filter.
    return profiles.selectExpr("*", f"{wrapped_json} AS _sealed").selectExpr(
        "* EXCEPT (_sealed)", f"explode(array({record_expr})) AS record"
    )


def route_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``route`` (stock, etf or rejected), rejection ``reason`` and parsed ``record``."""
    kind_cases = " ".join(
        f"WHEN '{quote_type}' THEN '{kind}'" for kind, quote_type in QUOTE_TYPES.items()
    )
    is_nested = f"NOT {_is_dropped('entry.key')} AND left(schema_of_variant(entry.value), 5) IN ('ARRAY', 'OBJEC')"
    return (
        _with_parsed_record(profiles.dropDuplicates(["fetch_id"]))
        .selectExpr(
            "*",
            f"CASE try_cast(record['quoteType'] AS string) {kind_cases} END AS kind",
        )
        .selectExpr(
            "*",
            f"""explode(array(CASE WHEN info IS NULL THEN 'no_answer'
                                   WHEN record IS NULL THEN 'malformed'
                                   WHEN kind IS NULL THEN 'other_type'
                                   WHEN exists(map_entries(record), entry -> {is_nested}) THEN 'nested_value'
                              END)) AS reason""",
        )
        .selectExpr("* EXCEPT (kind)", "IF(reason IS NULL, kind, 'rejected') AS route")
    )


def filter_accepted_profiles(routed: DataFrame) -> DataFrame:
    """Return the accepted stock and fund records, with ``route`` renamed to ``kind``."""
    return (
        routed.filter("reason IS NULL")
        .withColumnRenamed("route", "kind")
        .drop("reason")
    )


def rejected_profiles(routed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw response and rejection reason."""
    return routed.filter("reason IS NOT NULL").drop("route", "record")


def profile_fields(routed: DataFrame) -> DataFrame:
    """Explode each accepted record into one row per field, with at most one numeric, text or date value."""
    is_superseded = f"kind = 'stock' AND key = '{STORED_NAME}' AND map_contains_key(record, '{SENT_NAME}')"
    is_integral = "nvl(try_cast(value AS decimal(38, 20)) % 1 = 0, true)"
    entries = (
        filter_accepted_profiles(routed)
        .selectExpr("*", "explode(record)")
        .filter(
            f"key != 'symbol' AND NOT {_is_dropped('key')} AND NOT ({is_superseded})"
        )
        .selectExpr("*", "schema_of_variant(value) AS type")
        .selectExpr(
            "*",
            # Cast to decimal first so that rounding applies to the original digits, not to the nearest double.
            """CASE WHEN type NOT IN ('STRING', 'VOID')
                    THEN nvl(double(try_cast(value AS decimal(38, 3))), try_cast(value AS double)) END AS number""",
            f"key = '{DATE_FIELD}' AND type != 'BOOLEAN' AND {is_integral} AS is_epoch",
        )
    )
    return entries.select(
        "fetch_id",
        expr(
            f"IF(kind = 'stock' AND key = '{SENT_NAME}', '{STORED_NAME}', key) AS field"
        ),
        "symbol",
        "kind",
        "fetched_at",
        when(~col("is_epoch"), finite_or_null("number")).alias("num_value"),
        expr(
            "IF(type = 'STRING', nullif(try_cast(value AS string), 'Infinity'), NULL) AS text_value"
        ),
        expr(
            f"""IF(is_epoch AND number BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND},
                   date_from_unix_date(try_cast(floor(number / 86400) AS int)), NULL) AS date_value"""
        ),
    )


def get_current_fields(fields: DataFrame) -> DataFrame:
    """Return the current value of each field per symbol and kind.

    An explicit null overwrites the previous value for stocks but is ignored for funds. For both, a field
    missing from a response keeps its previous value.
    """
    return latest_per_key(
        fields.filter(f"kind = 'stock' OR {HAS_VALUE}"), FIELD_KEY, RECORD_ORDER
    )


def filter_fields(
    fields: DataFrame, kind: str, field_names: Sequence[str]
) -> DataFrame:
    """Filter rows to the given kind and field names."""
    return fields.filter(
        f"kind = {sql_string(kind)} AND {sql_in('field', field_names)}"
    )


def get_field_value(field_name: str, value_expr: str) -> Column:
    """Return an aggregate expression that selects ``value_expr`` for ``field_name`` from a symbol's current fields."""
    return expr(f"max({value_expr}) FILTER (WHERE field = {sql_string(field_name)})")


def collect_profile_records(current_fields: DataFrame) -> DataFrame:
    """Return one row per kind and symbol, with a ``cells`` map from field name to its ``FIELD_VALUES`` struct."""
    map_entry = f"struct(field, struct({', '.join(FIELD_VALUES)}))"
    return current_fields.groupBy("symbol", "kind").agg(
        expr(f"map_from_entries(collect_list({map_entry})) AS cells")
    )


def resolve_symbol_kinds(current_fields: DataFrame) -> DataFrame:
    """Resolve each symbol's display ``kind``: stock if it has any stock fields, otherwise etf."""
    return current_fields.groupBy("symbol").agg(
        expr("IF(bool_or(kind = 'stock'), 'stock', 'etf') AS kind")
    )


def summarize_load_outcomes(
    tickers: DataFrame, routes: DataFrame, current_fields: DataFrame
) -> DataFrame:
    """Count each ticker's records by route and non-null fields by kind, and label it loaded, rejected or missing."""
    counters = (
        "stock_records",
        "etf_records",
        "rejected_records",
        "stock_fields",
        "etf_fields",
    )
    counts = (
        routes.selectExpr("symbol AS ticker", "route || '_records' AS counter")
        .union(
            current_fields.filter(HAS_VALUE).selectExpr("symbol", "kind || '_fields'")
        )
        .groupBy("ticker")
        .agg(
            *(
                expr(f"count_if(counter = '{counter}') AS {counter}")
                for counter in counters
            )
        )
    )
    return (
        tickers.join(counts, "ticker", "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN stock_records + etf_records > 0 THEN 'loaded'
                    WHEN rejected_records > 0 THEN 'rejected' ELSE 'missing' END AS outcome""",
        )
    )
