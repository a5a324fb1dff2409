"""Streaming jobs that maintain live tables of sensor readings. Each job stores its files in its own ``folder``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    shift_time,
    utc_date,
)
from plugtide.operators.readings import sensor_values, with_event_time
from plugtide.operators.sessions import SESSION_GAP_S, merge_spans, readings_to_spans
from plugtide.operators.skew import broadcast_if_small
from plugtide.schemas import SENSOR_KEY
from plugtide.scratch import cached
from plugtide.sources.tables import BatchId, KeyedTable
from plugtide.streaming.runner import LiveTable, for_each_batch, materialize_aggregate

ALERT_AFTER_BREACHES = 3

_SESSIONS_SCHEMA = (
    "device_id string, started_at timestamp, ended_at timestamp, readings bigint"
)


def sensor_windows(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    length_s: int = 5 * SECONDS_PER_MINUTE,
) -> LiveTable:
    """Maintain tumbling-window aggregates per site and sensor type, including late-arriving rows."""
    keys = ["source", "sensor_type", "window_start"]
    windows = (
        with_event_time(sensor_values(readings))
        .withColumn("window_start", floor_time("measured_at", length_s))
        .groupBy(keys)
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return materialize_aggregate(windows, keys, folder, every, by_day_of="window_start")


def latest_values(
    readings: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain each sensor's latest value by event time, regardless of arrival order."""
    latest_readings = (
        with_event_time(sensor_values(readings))
        .groupBy(*SENSOR_KEY)
        .agg(
            F.max(F.struct("measured_at", "value")).alias("last"),
            F.count("*").alias("readings"),
        )
        .select(*SENSOR_KEY, "last.*", "readings")
    )
    return materialize_aggregate(latest_readings, SENSOR_KEY, folder, every)


def range_alerts(
    readings: DataFrame,
    presets: DataFrame,
    folder: str,
    every: str | None = None,
    min_breaches: int = ALERT_AFTER_BREACHES,
) -> LiveTable:
    """Maintain an alert per sensor and hour with at least ``min_breaches`` readings outside the preset range."""
    ranges = broadcast_if_small(presets.select("sensor_type", "lo", "hi"))
    breaches = (
        sensor_values(readings)
        .join(ranges, "sensor_type")
        .filter("value < lo OR value > hi")
    )
    alerts = (
        with_event_time(breaches)
        .groupBy(
            *SENSOR_KEY, floor_time("measured_at", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("breaches"),
            F.min("measured_at").alias("first_breach"),
            F.expr("max(least(abs(value - lo), abs(value - hi)))").alias(
                "worst_excess"
            ),
        )
        .filter(F.col("breaches") >= min_breaches)
    )
    return materialize_aggregate(
        alerts, [*SENSOR_KEY, "hour_start"], folder, every, by_day_of="hour_start"
    )


def publisher_sessions(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    gap_s: int = SESSION_GAP_S,
) -> LiveTable:
    """Maintain each device's publishing sessions, extending and merging them as late rows arrive.

    Spark's ``session_window`` either drops late rows or rewrites all sessions on every batch.
    This job merges each batch only with stored sessions within ``gap_s`` of the device's time range
    in that batch. Sessions are partitioned by end date, so earlier partitions are pruned.
    """
    device_keys = ["device_id"]
    session_keys = ["device_id", "started_at"]
    end_day = F.unix_date(utc_date("ended_at"))
    table = KeyedTable(
        readings.sparkSession,
        f"{folder}/result",
        _SESSIONS_SCHEMA,
        session_keys,
        end_day,
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(readings_to_spans(batch_df, device_keys, gap_s)) as spans:
            time_bounds = spans.groupBy(device_keys).agg(
                shift_time(F.min("started_at"), -gap_s).alias("since"),
                shift_time(F.max("ended_at"), gap_s).alias("until"),
            )
            if (
                first_day := time_bounds.agg(
                    F.unix_date(utc_date(F.min("since")))
                ).first()[0]
            ) is None:
                return
            recent = table.read(lambda day: int(day) >= first_day).join(
                broadcast_if_small(time_bounds), device_keys
            )
            with cached(
                recent.filter("ended_at >= since AND started_at <= until").select(
                    spans.columns
                )
            ) as affected:
                table.upsert(
                    merge_spans(spans.union(affected), device_keys, gap_s),
                    batch_id,
                    removed=affected,
                )

    event_times = with_event_time(readings).select("device_id", "measured_at")
    return LiveTable(
        for_each_batch(event_times, upsert_sessions, f"{folder}/checkpoint", every),
        table,
    )
