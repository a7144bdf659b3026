"""Jobs that load company and fund profiles into the store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.profile_columns import (
    TypeRanks,
    infer_type_ranks,
    is_additive_schema_change,
    pivot_to_wide,
    build_wide_schema,
)
from tickerloom.operators.profiles import (
    KINDS,
    get_current_fields,
    summarize_load_outcomes,
    profile_fields,
    rejected_profiles,
    route_profiles,
)
from tickerloom.runtime import cached, run_together
from tickerloom.sources.store import Store
from tickerloom.sources.tables import TICKER_PROFILES


def load_profiles(spark: SparkSession, *, profiles: str, store: str) -> DataFrame:
    """Merge all profiles into the store, and return the stored fields, one row per kind, symbol and field."""
    tables = Store(spark, store)
    merge_profiles(TICKER_PROFILES.read(spark, profiles), tables)
    return tables.profile_fields.read()


def merge_profiles(
    profiles: DataFrame, store: Store, kinds: Sequence[str] = KINDS
) -> None:
    """Upsert profiles field by field and quarantine rejected records. Idempotent and independent of batch order."""
    with cached(route_profiles(profiles)) as routed:
        _merge_routed(routed, store, kinds)


def load_ticker_profiles(
    tickers: DataFrame, profiles: DataFrame, store: Store
) -> DataFrame:
    """Merge the profiles of the given tickers only, then store and return the load outcome per ticker."""
    with cached(
        route_profiles(filter_profiles_by_tickers(tickers, profiles))
    ) as routed:
        _merge_routed(routed, store)
        outcomes = summarize_load_outcomes(tickers, routed, store.profile_fields.read())
        return store.table("profile_loads", ["ticker"]).replace(outcomes)


def filter_profiles_by_tickers(tickers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile records for the given tickers."""
    return profiles.join(tickers.selectExpr("ticker AS symbol"), "symbol", "left_semi")


def _merge_routed(
    routed: DataFrame, store: Store, kinds: Sequence[str] = KINDS
) -> None:
    is_initial_load = not store.profile_fields.has_data()
    # Run this first to populate the cache. Concurrent readers would each parse the blocks missing from their executor.
    store.rejected_profiles.upsert(rejected_profiles(routed))
    fields = profile_fields(routed).filter(col("kind").isin(*kinds))
    batch, type_ranks = run_together(
        store.spark,
        lambda: store.profile_fields.upsert(get_current_fields(fields)),
        # Include superseded values in type inference. Otherwise the types would depend on batch order.
        lambda: infer_type_ranks(fields),
    )
    touched = (
        batch
        if is_initial_load
        else store.profile_fields.read(only=batch.select("kind", "symbol").distinct())
    )
    run_together(
        store.spark,
        *(
            partial(_refresh_wide_table, store, kind, touched, type_ranks[kind])
            for kind in kinds
        ),
    )


def _refresh_wide_table(
    store: Store, kind: str, touched: DataFrame, widths: TypeRanks
) -> None:
    """Upsert the rows of the affected symbols. An existing table is rewritten only when a column's type changes."""
    table = store.wide_profiles[kind]
    matches_kind = col("kind") == kind
    existing_schema = table.read().schema if table.exists() else None
    schema = build_wide_schema(widths, existing_schema)
    if existing_schema and is_additive_schema_change(schema, existing_schema):
        table.upsert(pivot_to_wide(touched.filter(matches_kind), schema))
    else:
        table.replace(
            pivot_to_wide(store.profile_fields.read().filter(matches_kind), schema)
        )


def split_profiles(spark: SparkSession, *, profiles: str, output: str) -> DataFrame:
    """Write stock, fund and rejected records to separate tables with their raw text, and return their union."""
    tables = Store(spark, output)

    def write_route(route: str) -> DataFrame:
        return tables.table(f"{route}_records", ["fetch_id"]).replace(
            routed.filter(col("route") == route)
        )

    with cached(
        route_profiles(TICKER_PROFILES.read(spark, profiles)).drop("record")
    ) as routed:
        return reduce(
            DataFrame.union,
            run_together(
                spark, *(partial(write_route, route) for route in (*KINDS, "rejected"))
            ),
        )
