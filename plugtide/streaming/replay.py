"""Publish plug files to the broker as they arrive in a directory."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from plugtide.operators.messages import PublisherConfig, build_plug_messages
from plugtide.operators.plug_lines import (
    find_invalid_lines,
    extract_valid_readings,
    parse_plug_lines,
)
from plugtide.sources.broker import Broker
from plugtide.sources.text_files import stream_plug_lines
from plugtide.streaming.runner import start


class ReplayQueries(NamedTuple):
    """The publish and quarantine queries of a running replay."""

    publishing: StreamingQuery
    quarantining: StreamingQuery

    def wait(self) -> None:
        """Wait for both queries to terminate. If one fails, stop the other and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self]):
                continue
        finally:
            for query in self:
                query.stop()


def replay_stream(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    quarantine_path: str,
    checkpoint: str,
    publisher: PublisherConfig = PublisherConfig(),
    files_per_batch: int | None = None,
    every: str | None = None,
) -> ReplayQueries:
    """Publish the valid lines of each new file and write the invalid lines to the quarantine table."""
    lines = stream_plug_lines(spark, folder, files_per_batch)
    message_writer = broker.publisher(
        build_plug_messages(extract_valid_readings(parse_plug_lines(lines)), publisher)
    )
    quarantine_writer = (
        find_invalid_lines(lines)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
    )
    return ReplayQueries(
        start(message_writer, f"{checkpoint}/messages", every),
        start(quarantine_writer, f"{checkpoint}/quarantine", every),
    )
