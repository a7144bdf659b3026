"""Wide profile tables: one row per symbol and one typed column per field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickerloom.functions.literals import sql_string
from tickerloom.operators.profiles import KINDS, collect_profile_records

# Column types in widening order; a field gets the widest type that any of its values requires. The first entry
# is the default for fields with only null values so far.
COLUMN_TYPES = (
    StringType(),
    IntegerType(),
    FloatType(),
    DoubleType(),
    TimestampType(),
    StringType(),
)
# A table with more columns would not fit in a query plan. Exceeding the limit raises instead of dropping fields.
MAX_COLUMNS = 100_000

# Maps each field to the index of its type in COLUMN_TYPES.
TypeRanks = Mapping[str, int]

# The empty name, the key column, and the helper columns added when reading a keyed table.
_RESERVED_NAMES = ("", "symbol", "_commit", "_rank", "_part")
_CAST_TEMPLATES = {
    "int": "try_cast({cell}.num_value AS int)",
    "float": "float({cell}.num_value)",
    "double": "{cell}.num_value",
    "timestamp": "timestamp_seconds(86400L * unix_date({cell}.date_value))",
    "string": "coalesce({cell}.text_value, format_number({cell}.num_value, '0.###'), string({cell}.date_value))",
}


def infer_type_ranks(fields: DataFrame) -> dict[str, TypeRanks]:
    """Infer, per kind and field, the rank of the narrowest type that can hold all of the field's values."""
    rank_expr = """CASE WHEN text_value IS NOT NULL THEN 5
                    WHEN date_value IS NOT NULL THEN 4
                    WHEN num_value NOT BETWEEN -2147483648 AND 2147483647 THEN 3
                    WHEN num_value % 1 != 0 THEN 2
                    WHEN num_value IS NOT NULL THEN 1 ELSE 0 END"""
    rank_rows = (
        fields.groupBy("kind", "field")
        .agg(F.expr(f"max({rank_expr}) AS width"))
        .take(MAX_COLUMNS + 1)
    )
    _check_column_limit(len(rank_rows))
    return {
        kind: {row.field: row.width for row in rank_rows if row.kind == kind}
        for kind in KINDS
    }


def build_wide_schema(
    type_ranks: TypeRanks, existing: StructType | None = None
) -> StructType:
    """Build a schema with the ``symbol`` key and a column per new or existing field, widening types as needed.

    The result is independent of field arrival order. Spark column names are case-insensitive, so name
    collisions are resolved by appending underscores. The original field name is stored in the column metadata.
    """
    existing_ranks = {
        column.metadata["field"]: column.metadata["width"]
        for column in existing or []
        if column.name != "symbol"
    }
    fields = sorted({*existing_ranks, *type_ranks})
    used_names = set(_RESERVED_NAMES)
    _check_column_limit(len(fields))
    columns = [StructField("symbol", StringType(), metadata={"key": True})]
    for field in fields:
        name = field
        rank = max(type_ranks.get(field, 0), existing_ranks.get(field, 0))
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(
            StructField(
                name,
                COLUMN_TYPES[rank],
                metadata={"field": field, "width": rank, "key": False},
            )
        )
    return StructType(columns)


def is_additive_schema_change(schema: StructType, existing: StructType) -> bool:
    """Return whether rows written with the ``existing`` schema can be read with the new one."""

    def get_column_signatures(columns: StructType) -> set[tuple]:
        return {
            (column.name, column.dataType, column.metadata.get("field"))
            for column in columns
        }

    return get_column_signatures(existing) <= get_column_signatures(schema)


def _check_column_limit(num_fields: int) -> None:
    if num_fields > MAX_COLUMNS:
        raise ValueError(
            f"The profiles have over {MAX_COLUMNS} different fields, too many to give each a column."
        )


def pivot_to_wide(current_fields: DataFrame, schema: StructType) -> DataFrame:
    """Pivot the current fields of one kind into the columns of a schema from ``build_wide_schema``."""
    cast_exprs = [
        _CAST_TEMPLATES[column.dataType.simpleString()].format(
            cell=f"cells[{sql_string(column.metadata['field'])}]"
        )
        for column in schema.fields[1:]
    ]
    return collect_profile_records(current_fields).select(
        *(
            F.expr(expr).alias(column.name, metadata=column.metadata)
            for expr, column in zip(["symbol", *cast_exprs], schema)
        )
    )
