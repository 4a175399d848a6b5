"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to any session passed to the library. No job depends on the session time zone or on
# ANSI mode, so those are left unchanged.
REQUIRED_SETTINGS = {
    # The default, INT96, has no usable statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Stored JSON values must round-trip unchanged; shredding would alter their numeric types.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Split join partitions skewed by a high-volume merchant, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-transaction state outgrows the heap. RocksDB keeps it on disk and checkpoints changes only.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillflow")
    if master:
        builder = builder.master(master)
    merged_settings = {**REQUIRED_SETTINGS, **RECOMMENDED_SETTINGS, **(settings or {})}
    return builder.config(map=merged_settings).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply ``REQUIRED_SETTINGS`` to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on the driver host."""
    return spark.conf.get("spark.master").startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"
