"""Setup job that creates the store's main tables."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.profile_columns import infer_type_ranks, build_wide_schema
from tickerloom.operators.profiles import profile_fields, route_profiles
from tickerloom.runtime import run_together
from tickerloom.sources.store import Store
from tickerloom.sources.tables import TICKER_PROFILES


def set_up_store(spark: SparkSession, *, store: str, profiles: str) -> DataFrame:
    """Create the posts, stock and fund tables if they don't exist, and list their columns.

    The profile tables get a column for every field found in any record, with a type wide enough for all its values.
    """
    tables = Store(spark, store)
    create_tables(tables, TICKER_PROFILES.read(spark, profiles))
    return describe_tables(tables)


def create_tables(store: Store, profiles: DataFrame) -> None:
    """Create the missing tables. The profiles are read only if a profile table is missing."""
    missing = {
        kind: table for kind, table in store.wide_profiles.items() if not table.exists()
    }
    type_ranks = (
        infer_type_ranks(profile_fields(route_profiles(profiles))) if missing else {}
    )
    create_tasks = [
        partial(table.create, build_wide_schema(type_ranks[kind]))
        for kind, table in missing.items()
    ]
    run_together(store.spark, store.posts.create, *create_tasks)


def describe_tables(store: Store) -> DataFrame:
    """Return one row per column of the posts, stock and fund tables."""
    table_dfs = [
        (store.posts, store.read_posts()),
        *((table, table.read()) for table in store.wide_profiles.values()),
    ]
    columns = [
        {
            "table_name": table.name,
            "column_name": column.metadata.get("field", column.name),
            "column_type": column.dataType.simpleString(),
            "is_key": column.name in table.key,
        }
        for table, df in table_dfs
        for column in df.schema
    ]
    return store.spark.createDataFrame(pa.Table.from_pylist(columns))
