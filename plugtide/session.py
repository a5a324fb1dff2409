"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings, fixed at session startup. Call-site capture makes building each column several times slower,
# and streaming and iterative jobs reuse more generated classes than the default codegen cache holds.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_JOIN_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Keep the last value of a duplicate JSON key. By default, Spark treats such documents as malformed.
JSON_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# HotSpot does not JIT-compile methods over 8,000 bytes. When whole-stage codegen would exceed that limit,
# fall back to per-operator execution, whose smaller methods do get compiled.
CODEGEN_DEFAULTS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Microsecond timestamps, unlike Spark's default INT96, have Parquet statistics that enable data skipping.
SQL_DEFAULTS = {
    **SKEW_JOIN_DEFAULTS,
    **JSON_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "plugtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default unless the cluster or the caller has already set a value."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to actions run within the block, and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
