"""Filters that select readings for analysis. They are simple enough for Parquet predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.numbers import is_finite
from plugtide.functions.times import parse_instant
from plugtide.schemas import PLUG


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN and is pushed down."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_valid_readings(readings: DataFrame, *properties: int) -> DataFrame:
    """Return plug readings of the given properties with a non-null plug key and value. NaN is kept."""
    return filter_not_null(readings, *PLUG, "value").filter(
        F.col("property").isin(*properties)
    )


def filter_finite_readings(readings: DataFrame, *properties: int) -> DataFrame:
    """Return valid plug readings with a finite value."""
    return filter_valid_readings(readings, *properties).filter(is_finite("value"))


def filter_timestamped_readings(readings: DataFrame, *properties: int) -> DataFrame:
    """Return finite plug readings with a non-null ``measured_at``."""
    return filter_not_null(filter_finite_readings(readings, *properties), "measured_at")


def sensor_values(readings: DataFrame) -> DataFrame:
    """Return sensor readings that have a sensor type and a finite value."""
    return filter_not_null(readings, "sensor_type").filter(is_finite("value"))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Parse ``ts`` into ``measured_at``, dropping sensor readings without a valid timestamp."""
    parsed = with_column_evaluated_once(
        readings, "measured_at", parse_instant(F.col("ts"))
    )
    return filter_not_null(parsed, "measured_at")


def deduplicate_by_timestamp(
    readings: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate readings by series key and ``measured_at``, keeping the maximum value."""
    return readings.groupBy(*series_keys, "measured_at").agg(
        F.max("value").alias("value")
    )
