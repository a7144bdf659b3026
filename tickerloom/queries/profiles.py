"""Reports on company and fund profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set

from tickerloom.operators.dashboard import fact_table, preferred_fact_table, summaries
from tickerloom.operators.profile_reports import (
    build_change_history,
    compare_sectors,
    detect_schema_drift,
)
from tickerloom.operators.profiles import get_current_fields
from tickerloom.plans.profiles import merge_profiles, split_profiles
from tickerloom.queries import inputs
from tickerloom.runtime import new_scratch_location
from tickerloom.sources.tables import FACT_LABELS, TICKER_PROFILES


def profile_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each fetched profile to stocks, funds or rejects, with a reason for each rejection."""
    routed = split_profiles(
        spark,
        profiles=TICKER_PROFILES.location(data_dir),
        output=new_scratch_location(spark, "routes"),
    )
    return routed.select("fetch_id", "symbol", "route", "reason")


def profile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed fields of each accepted profile."""
    return inputs.load_profile_fields(spark, data_dir)


def _upsert_in_two_batches(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    store = inputs.create_scratch_store(spark)
    for batch in inputs.split_loads(
        TICKER_PROFILES.load(spark, data_dir), inputs.SECOND_LOAD_START
    ):
        merge_profiles(batch, store, [kind])
    return store.profile_fields.read().drop("kind", "fetched_at")


def stock_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stock fields after upserting two batches. An explicit null clears the existing value."""
    return _upsert_in_two_batches(spark, data_dir, "stock")


def etf_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fund fields after upserting two batches. An explicit null preserves the existing value."""
    return _upsert_in_two_batches(spark, data_dir, "etf")


def profile_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and observed data types of each profile field."""
    return detect_schema_drift(inputs.load_profile_fields(spark, data_dir))


def _build_facts(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    labels = FACT_LABELS.load(spark, data_dir).filter(col("kind") == kind)
    # Merge only labeled fields and quoteType. Every record has a quoteType, so symbols with no labeled fields are kept.
    is_labeled = array_contains(
        labels.select(collect_set("field")).scalar(), col("field")
    )
    fields = inputs.load_profile_fields(spark, data_dir).filter(col("kind") == kind)
    return fact_table(
        get_current_fields(fields.filter(is_labeled | (col("field") == "quoteType"))),
        labels,
    ).drop("kind")


def stock_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's labeled facts for each stock."""
    return _build_facts(spark, data_dir, "stock")


def etf_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's labeled facts for each fund."""
    return _build_facts(spark, data_dir, "etf")


def ticker_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticker's fact sheet from its stock profile, falling back to its fund profile."""
    return preferred_fact_table(
        inputs.load_current_fields(spark, data_dir), FACT_LABELS.load(spark, data_dir)
    )


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and description of each stock and fund."""
    return summaries(inputs.load_current_fields(spark, data_dir))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each stock's name, sector, industry and recommendation."""
    return build_change_history(inputs.load_profile_fields(spark, data_dir))


def sector_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap, valuation and dividend yield per sector."""
    return compare_sectors(inputs.load_current_fields(spark, data_dir))
