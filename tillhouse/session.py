"""Spark session setup and tuning defaults. The jobs produce the same results in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# If a JSON object has duplicate keys, keep the last value.
DUPLICATE_JSON_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# AQE coalesces shuffle partitions by compressed size, a poor proxy for the cost of parsing or writing orders.
# This only prevents idle cores; large shuffles still follow Spark's advisory partition size.
USE_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column, and wide plans have thousands of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share much of their generated code, and the default codegen cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SQL_DEFAULTS = {
    **DUPLICATE_JSON_KEYS,
    **USE_ALL_CORES,
    # Order data is highly compressible, so even 1 MB of Parquet justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Unlike Spark's default encoding, this lets timestamp predicates be pushed down to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, shared checkpoint folder and resource sizing come from the cluster."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply `defaults` for the rest of the session, without overriding keys that are already set."""
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` for the duration of the block, without overriding keys that are already set."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
