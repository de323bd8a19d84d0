"""Recommended Spark settings for these jobs. They affect performance only, never results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no usable statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up unreferenced checkpoints, which long-running streams require.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, every stream restart gets a new class loader and recompiles all code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Messages compress so well that a split of Spark's default size takes minutes to parse.
MESSAGE_SPLIT_BYTES = 8 * 1024 * 1024

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def build_session(
    app_name: str = "ductflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap the input split size for messages to avoid straggler tasks."""
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    configured_bytes = int(size) * 1024 ** "bkmgtp".index(unit)
    return {_MAX_PARTITION_BYTES_KEY: str(min(configured_bytes, MESSAGE_SPLIT_BYTES))}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override a running session's SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
