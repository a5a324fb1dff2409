"""Jobs that publish recorded plug files and sensor readings to a broker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plugtide.errors import DataError
from plugtide.operators import plug_lines
from plugtide.operators.messages import (
    PublisherConfig,
    RoutingConfig,
    encode_messages,
    build_plug_messages,
    route_sensor_readings,
)
from plugtide.scratch import materialize
from plugtide.sources.broker import Broker
from plugtide.sources.text_files import read_plug_lines


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append invalid lines to the quarantine table, and return the whole table."""
    invalid_lines = plug_lines.find_invalid_lines(lines)
    invalid_lines.write.parquet(path, "append")
    return lines.sparkSession.read.schema(invalid_lines.schema).parquet(path)


def replay_files(
    spark: SparkSession,
    files: str | Sequence[str],
    broker: Broker,
    publisher: PublisherConfig = PublisherConfig(),
    quarantine: str | None = None,
) -> None:
    """Publish every line of the plug files as a message.

    Unless a ``quarantine`` path is given, an invalid line fails the job before anything is published.
    """
    lines = read_plug_lines(spark, files)
    parsed = plug_lines.parse_plug_lines(lines)
    if quarantine:
        quarantine_lines(lines, quarantine)
    elif (
        invalid_line := plug_lines.find_invalid_lines(lines)
        .orderBy("file_name", "line_no")
        .first()
    ):
        raise DataError(
            f"{invalid_line.file_name}, line {invalid_line.line_no}: {invalid_line.reason}"
        )
    broker.publish(
        build_plug_messages(plug_lines.extract_valid_readings(parsed), publisher)
    )


def replay_until_stop(
    spark: SparkSession,
    files: str | Sequence[str],
    broker: Broker,
    limit: int = 0,
    publisher: PublisherConfig = PublisherConfig(),
) -> DataFrame:
    """Publish each file up to its first invalid line or ``limit``, and return the per-file replay bounds."""
    lines = read_plug_lines(spark, files)
    bounds = materialize(plug_lines.compute_replay_bounds(lines, limit))
    parsed = plug_lines.parse_plug_lines(
        plug_lines.filter_lines_within_bounds(lines, bounds)
    )
    broker.publish(
        build_plug_messages(plug_lines.extract_valid_readings(parsed), publisher)
    )
    return bounds


def publish_sensor_readings(
    readings: DataFrame,
    configs: DataFrame | None,
    broker: Broker,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Publish readings using per-device ``configs``, falling back to ``routing``, and return the routed rows."""
    routed = route_sensor_readings(readings, configs, routing)
    broker.publish(encode_messages(routed))
    return routed
