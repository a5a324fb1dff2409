"""Sessionize readings by inactivity gap, without sorting the raw readings.

Readings in the same time bucket always share a session when the bucket width equals the allowed gap.
They are therefore pre-aggregated map-side into one *span* per bucket, and only the spans are sorted.
The number of spans per series is bounded by its time range, regardless of its publish rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
)

SESSION_GAP_S = 10 * SECONDS_PER_MINUTE


def readings_to_spans(
    readings: DataFrame, keys: Sequence[str], gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Aggregate readings into spans with the keys, ``started_at``, ``ended_at`` and a ``readings`` count."""
    return (
        readings.groupBy(*keys, floor_time("measured_at", gap_s).alias("_period"))
        .agg(
            F.min("measured_at").alias("started_at"),
            F.max("measured_at").alias("ended_at"),
            F.count("*").alias("readings"),
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_s`` apart into sessions with the same schema."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(max_previous_end, "started_at") <= gap_s * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .drop("_session")
    )
