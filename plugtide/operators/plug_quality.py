"""Data quality metrics for stored plug readings: completeness, duplicates and ingestion latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.numbers import is_finite
from plugtide.functions.times import seconds_between
from plugtide.operators.ranks import percentiles
from plugtide.operators.readings import filter_not_null
from plugtide.schemas import LOAD, PLUG, WORK

LATE_AFTER_S = 60


def summarize_data_quality(readings: DataFrame) -> DataFrame:
    """Count total and duplicate rows by shard and validation verdict."""
    is_known_property = F.coalesce(F.col("property").isin(LOAD, WORK), F.lit(False))
    verdict = (
        F.when(F.expr(" OR ".join(f"{key} IS NULL" for key in PLUG)), "missing_key")
        .when(~is_known_property, "bad_property")
        .when(F.isnull("value"), "missing_value")
        .when(~is_finite("value"), "not_finite")
        .when(F.col("value") < 0, "negative")
        .when(F.isnull("measured_at"), "missing_time")
        .otherwise("ok")
    )
    dedup_columns = [column for column in readings.columns if column != "stored_at"]
    return (
        readings.groupBy(*dedup_columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("shard", verdict.alias("verdict"))
        .agg(
            F.sum("copies").alias("readings"),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
    )


def ingest_delays(readings: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Compute exact percentiles of ingestion latency (``measured_at`` to ``stored_at``) per source."""
    delays = filter_not_null(readings, "measured_at").select(
        "source", seconds_between("measured_at", "stored_at").alias("delay")
    )
    late_count = F.sum(
        F.when(F.col("delay") > late_after_s, F.col("copies")).otherwise(0)
    )
    extra_aggregates = [late_count.alias("late"), F.max("delay").alias("max_delay")]
    return percentiles(delays, ["source"], "delay", also=extra_aggregates).select(
        "source",
        F.col("n").alias("readings"),
        "late",
        "p50",
        "p90",
        "p95",
        "p99",
        "max_delay",
    )
