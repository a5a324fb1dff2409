"""Streaming queries that process all currently available data and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.queries import sql_parts as sql
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table, stream_table
from plugtide.streaming import ingest, plugs, sensors


def stream_avg_load_per_plug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each plug's mean load as readings arrive."""
    readings = stream_table(spark, data_dir, "plug_readings")
    return plugs.avg_load_per_plug(
        readings, new_scratch_path(spark, "plug-load")
    ).result()


def stream_total_work_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each house's energy consumption as counter readings arrive."""
    readings = stream_table(spark, data_dir, "plug_readings")
    return plugs.total_work_per_house(
        readings, new_scratch_path(spark, "house-work")
    ).result()


def stream_sliding_house_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each house's mean and peak plug load over a one-hour sliding window."""
    readings = stream_table(spark, data_dir, "plug_readings")
    return plugs.sliding_house_load(
        readings, new_scratch_path(spark, "house-load")
    ).result()


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plug readings so each is emitted exactly once despite delivery retries."""
    readings = stream_table(spark, data_dir, "plug_readings")
    deduplicated = plugs.deduplicate_readings(
        readings, new_scratch_path(spark, "distinct")
    ).result()
    return deduplicated.select(*plugs.READING_KEY_COLUMNS)


def stream_pair_load_and_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plug's load and work readings within a short event-time interval."""
    readings = stream_table(spark, data_dir, "plug_readings")
    return plugs.pair_load_and_work(readings, new_scratch_path(spark, "pairs")).result()


def stream_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by site and sensor type in five-minute tumbling windows."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return sensors.sensor_windows(readings, new_scratch_path(spark, "windows")).result()


def stream_latest_sensor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per device and sensor type."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return sensors.latest_values(readings, new_scratch_path(spark, "latest")).result()


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings per device and return each session's time range and reading count."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return sensors.publisher_sessions(
        readings, new_scratch_path(spark, "sessions")
    ).result()


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a sensor is repeatedly outside its preset range within an hour."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    presets = read_table(spark, data_dir, "sensor_presets")
    return sensors.range_alerts(
        readings, presets, new_scratch_path(spark, "alerts")
    ).result()


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each topic's throughput in records and bytes per minute."""
    records = stream_table(spark, data_dir, "broker_messages")
    return ingest.topic_throughput(
        records, new_scratch_path(spark, "throughput")
    ).result()


STREAM_AVG_LOAD_PER_PLUG_SQL = f"""
SELECT {sql.PLUG_KEY}, count(*) AS readings, avg(value) AS avg_load, max(stored_at) AS last_stored_at
FROM {sql.VALID_READINGS} WHERE property = 1 GROUP BY ALL"""

STREAM_TOTAL_WORK_PER_HOUSE_SQL = f"""
SELECT house_id, count(*) AS plugs, sum(delta) AS total_work_wh
FROM (SELECT house_id, {sql.WORK_RANGE} AS delta
      FROM {sql.VALID_READINGS} WHERE property = 0 GROUP BY {sql.PLUG_KEY})
GROUP BY house_id"""

STREAM_SLIDING_HOUSE_LOAD_SQL = f"""
SELECT house_id, time_bucket(INTERVAL 15 MINUTE, measured_at) - to_minutes(earlier) AS window_start,
       count(*) AS readings, avg(value) AS avg_load, max(value) AS max_load
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {sql.TIMESTAMPED_READINGS} WHERE property = 1)
GROUP BY ALL"""

STREAM_DEDUPLICATE_READINGS_SQL = f"""
SELECT DISTINCT reading_id, measured_at, property, value, {sql.PLUG_KEY} FROM {sql.IDENTIFIED_READINGS}"""

STREAM_PAIR_LOAD_AND_WORK_SQL = f"""
SELECT {sql.PLUG_KEY}, l.measured_at AS load_at, l.value AS load_w,
       w.measured_at AS work_at, w.value AS work_wh
FROM {sql.TIMESTAMPED_READINGS} l JOIN {sql.TIMESTAMPED_READINGS} w USING ({sql.PLUG_KEY})
WHERE l.property = 1 AND w.property = 0
  AND epoch_us(w.measured_at) - epoch_us(l.measured_at) BETWEEN 0 AND 60000000"""

STREAM_SENSOR_WINDOWS_SQL = f"""
SELECT source, sensor_type, time_bucket(INTERVAL 5 MINUTE, measured_at) AS window_start,
       count(*) AS readings, avg(value) AS avg_value, min(value) AS min_value,
       max(value) AS max_value
FROM {sql.SENSOR_VALUES} GROUP BY ALL"""

STREAM_LATEST_SENSOR_VALUES_SQL = f"""
SELECT device_id, sensor_type, measured_at, value, count(*) OVER sensor AS readings
FROM {sql.SENSOR_VALUES}
WINDOW sensor AS (PARTITION BY device_id, sensor_type)
QUALIFY row_number() OVER (sensor ORDER BY measured_at DESC, value DESC) = 1"""

STREAM_PUBLISHER_SESSIONS_SQL = f"""
SELECT device_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (epoch(measured_at - previous_at) > 600)
                OVER (PARTITION BY device_id ORDER BY measured_at) AS session
      FROM (SELECT *, lag(measured_at) OVER (PARTITION BY device_id ORDER BY measured_at)
                      AS previous_at
            FROM {sql.TIMESTAMPED_SENSOR_READINGS}))
GROUP BY device_id, session"""

STREAM_RANGE_ALERTS_SQL = f"""
SELECT device_id, sensor_type, date_trunc('hour', measured_at) AS hour_start, count(*) AS breaches,
       min(measured_at) AS first_breach, max(greatest(lo - value, value - hi)) AS worst_excess
FROM {sql.SENSOR_VALUES} JOIN sensor_presets USING (sensor_type)
WHERE value NOT BETWEEN lo AND hi GROUP BY ALL HAVING count(*) >= 3"""

STREAM_TOPIC_THROUGHPUT_SQL = """
SELECT topic, date_trunc('minute', arrived_at) AS minute_start, count(*) AS records,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(msg_value) AS null_values
FROM broker_messages GROUP BY ALL"""
