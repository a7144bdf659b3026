"""Spark session setup for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Mentions can be heavily skewed toward one ticker, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text scoring and JSON parsing are CPU-intensive, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use RocksDB because the streams never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single job generates more classes than the default codegen cache holds, and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
