"""Jobs that chain publishing, ingest and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.functions.numbers import finite_or_null
from plugtide.functions.times import SECONDS_PER_HOUR, floor_time
from plugtide.operators.messages import (
    PublisherConfig,
    RoutingConfig,
    encode_messages,
    route_sensor_readings,
)
from plugtide.operators.promotion import plug_readings_of
from plugtide.operators.topics import Subscription
from plugtide.plans.energy import HOUSE_WORK_TABLE, PLUG_LOAD_TABLE, write_energy_tables
from plugtide.schemas import SENSOR_READINGS_SCHEMA
from plugtide.sources.broker import Broker, ConsumerConfig, FolderBroker
from plugtide.sources.dataset import stream_files
from plugtide.sources.results import write_result
from plugtide.sources.store import DocumentStore
from plugtide.streaming.ingest import IngestSink, ingest_stream
from plugtide.streaming.replay import replay_stream
from plugtide.streaming.runner import start

HOURLY_LEVELS_TABLE = "hourly_levels"


def plug_files_to_energy(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    publisher: PublisherConfig = PublisherConfig(),
) -> DataFrame:
    """Publish plug files, ingest the messages into a sharded store and write both energy tables.

    Writes ``quarantine``, ``messages``, ``store``, ``rejects`` and ``results`` under ``folder``, and
    returns the summary row. A rerun processes only new data and interrupted batches.
    """
    broker = FolderBroker(f"{folder}/messages")
    checkpoint_dir = f"{folder}/checkpoints"
    replay_stream(
        spark, csv_folder, broker, f"{folder}/quarantine", checkpoint_dir, publisher
    ).wait()
    readings = plug_readings_of(_ingest_all(spark, broker, folder))
    return write_energy_tables(readings, f"{folder}/results", "overwrite")


def sensor_readings_to_levels(
    spark: SparkSession,
    readings: str,
    folder: str,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Publish sensor reading files, ingest the messages into a sharded store and compute hourly levels.

    Writes ``messages``, ``store``, ``rejects`` and ``results`` under ``folder``, and returns the mean
    value per topic, key and hour. A rerun processes only new data and interrupted batches.
    """
    broker = FolderBroker(f"{folder}/messages")
    routed = route_sensor_readings(
        stream_files(spark, readings, SENSOR_READINGS_SCHEMA), routing=routing
    )
    start(
        broker.publisher(encode_messages(routed)), f"{folder}/checkpoints/messages"
    ).awaitTermination()

    value = finite_or_null(F.col("value"))
    hourly_levels = (
        _ingest_all(spark, broker, folder)
        .groupBy(
            "topic", "msg_key", floor_time("ts", SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("documents"),
            F.count(value).alias("readings"),
            F.avg(value).alias("avg_value"),
        )
    )
    return write_result(
        hourly_levels, f"{folder}/results", HOURLY_LEVELS_TABLE, "overwrite"
    )


def _ingest_all(spark: SparkSession, broker: Broker, folder: str) -> DataFrame:
    """Ingest new records from all topics into the store under ``folder``, and return all its documents."""
    sink = IngestSink.at(spark, f"{folder}/store", f"{folder}/rejects")
    consumer = ConsumerConfig(start="earliest")
    ingest_stream(
        spark, broker, consumer, sink, f"{folder}/checkpoints/ingest"
    ).awaitTermination()
    return sink.store.read()


def house_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the output of ``plug_files_to_energy`` per house: document count, load and work."""
    documents = DocumentStore(spark, f"{folder}/store").read()
    document_counts = documents.groupBy("house_id").agg(F.count("*").alias("documents"))
    loads = (
        spark.read.parquet(f"{folder}/results/{PLUG_LOAD_TABLE}")
        .groupBy("house_id")
        .agg(F.count("*").alias("load_plugs"), F.sum("avg_load").alias("sum_avg_load"))
    )
    work = spark.read.parquet(f"{folder}/results/{HOUSE_WORK_TABLE}")
    overview = document_counts.join(loads, "house_id", "left").join(
        work, "house_id", "left"
    )
    return overview.fillna({"load_plugs": 0})


def relay(
    records: DataFrame,
    broker: Broker,
    sink: IngestSink,
    checkpoint: str,
    subscription: Subscription = Subscription(),
) -> None:
    """Replay archived records through a broker into a store, skipping messages already in the topics."""
    spark = records.sparkSession
    consumer = ConsumerConfig(subscription, start="latest")
    messages = records.selectExpr("topic", "msg_key AS key", "msg_value AS value")
    # An empty first run checks the producer and consumer, and pins the "latest" offsets before publishing.
    broker.publish(messages.limit(0))
    ingest_stream(spark, broker, consumer, sink, checkpoint).awaitTermination()
    broker.publish(messages)
    ingest_stream(spark, broker, consumer, sink, checkpoint).awaitTermination()
