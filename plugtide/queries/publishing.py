"""Queries that publish recorded plug files and sensor readings as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.operators.messages import RoutingConfig, decode_plug_messages
from plugtide.plans import publishing
from plugtide.plans.end_to_end import (
    house_overview,
    plug_files_to_energy,
    sensor_readings_to_levels,
)
from plugtide.queries import sql_parts as sql
from plugtide.scratch import new_scratch_path
from plugtide.sources.broker import FolderBroker
from plugtide.sources.dataset import read_table, table_path
from plugtide.streaming.replay import replay_stream


def quarantine_plug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be replayed, recording their location and rejection reason."""
    lines = read_table(spark, data_dir, "plug_lines")
    return publishing.quarantine_lines(lines, new_scratch_path(spark, "quarantine"))


def replay_plug_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded plug files, quarantining invalid lines, and return the messages."""
    scratch_dir = new_scratch_path(spark, "replay")
    broker = FolderBroker(f"{scratch_dir}/messages")
    source_path = table_path(data_dir, "plug_lines")
    publishing.replay_files(
        spark, source_path, broker, quarantine=f"{scratch_dir}/quarantine"
    )
    return decode_plug_messages(broker.records(spark))


def replay_plug_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the plug files as a stream and aggregate the published messages by key."""
    scratch_dir = new_scratch_path(spark, "replay")
    broker = FolderBroker(f"{scratch_dir}/messages")
    source_path = table_path(data_dir, "plug_lines")
    replay_stream(
        spark,
        source_path,
        broker,
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/checkpoints",
    ).wait()
    return (
        decode_plug_messages(broker.records(spark))
        .groupBy("msg_key")
        .agg(
            F.count("*").alias("messages"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def strict_replay_with_limit(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Publish each file up to its first invalid line or the limit, and report progress per file."""
    broker = FolderBroker(new_scratch_path(spark, "messages"))
    return publishing.replay_until_stop(
        spark, table_path(data_dir, "plug_lines"), broker, limit
    )


def plug_files_to_house_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest the plug files, build the energy tables and return a per-house summary."""
    scratch_dir = new_scratch_path(spark, "plug-files")
    plug_files_to_energy(spark, table_path(data_dir, "plug_lines"), scratch_dir)
    return house_overview(spark, scratch_dir)


def publish_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sensor readings, using each device's config to select the topic and message key."""
    return publishing.publish_sensor_readings(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "publisher_configs"),
        FolderBroker(new_scratch_path(spark, "messages")),
    )


def sensor_readings_to_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings to per-sensor topics keyed by device, ingest them and aggregate by hour."""
    source_path = table_path(data_dir, "sensor_readings")
    scratch_dir = new_scratch_path(spark, "sensor-levels")
    routing = RoutingConfig(topic_mode="per-sensor", key_strategy="device")
    return sensor_readings_to_levels(spark, source_path, scratch_dir, routing)


SENSOR_READINGS_TO_HOURLY_LEVELS_SQL = f"""
SELECT sensor_type AS topic, device_id AS msg_key, date_trunc('hour', {sql.SENSOR_EVENT_TIME}) AS hour_start,
       count(*) AS documents, count(*) FILTER (isfinite(value)) AS readings,
       avg(value) FILTER (isfinite(value)) AS avg_value
FROM sensor_readings WHERE sensor_type IS NOT NULL GROUP BY ALL"""
