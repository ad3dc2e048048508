"""Recommended SparkSession configuration for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # HotSpot does not JIT-compile methods over 8000 bytes. Models and cleaners with dozens of columns
    # exceed that limit under whole-stage codegen and then run about four times slower than without it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Python workers hold a few off-heap copies of each batch, and 10,000 documents take tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Deduplication retains one key per observation indefinitely, and the default state store keeps them on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    # Iterative fits reuse a few hundred generated classes, but Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one on the master set by ``spark-submit``."""
    return apply_recommended_settings(
        SparkSession.getActiveSession() or _create_session(app_name)
    )


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any that the application has already set."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _create_session(app_name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
