"""Queries that ingest broker records and client requests into the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.operators import intake, normalize
from plugtide.operators.topics import TELEMETRY_TOPICS, Subscription
from plugtide.plans import maintenance, requests
from plugtide.plans.end_to_end import relay
from plugtide.schemas import RECORD_COORDINATES
from plugtide.scratch import new_scratch_path
from plugtide.sources.broker import ConsumerConfig, ProducerConfig, FolderBroker
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.store import open_store
from plugtide.streaming.ingest import (
    IngestSink,
    ingest_stream,
    open_rejects_table,
    resume_group,
)

_STORED_COLUMNS = ("sensor_type", "ts", "value", "doc", "doc_id", "shard")


def _destination(spark: SparkSession, base_dir: str) -> IngestSink:
    return IngestSink.at(spark, f"{base_dir}/store", f"{base_dir}/rejects")


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize heterogeneous broker records into documents with a sensor type and lineage."""
    return normalize.normalized_documents(
        read_table(spark, data_dir, "broker_messages")
    )


def infer_sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker record's normalized sensor type and the source it was inferred from."""
    decoded = normalize.decode_records(read_table(spark, data_dir, "broker_messages"))
    return normalize.infer_sensor_type(decoded).select(
        *RECORD_COORDINATES, "sensor_type", "origin"
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invalid broker records into the rejects table and return them with the reason."""
    rejected = normalize.find_rejects(read_table(spark, data_dir, "broker_messages"))
    table = open_rejects_table(spark, new_scratch_path(spark, "rejects"))
    table.upsert(rejected)
    return normalize.with_decoded_text(table.read()).select(
        *RECORD_COORDINATES, "reason", "value_text"
    )


def ingest_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest telemetry topics from the earliest offsets into a sharded store and return its rows."""
    scratch_dir = new_scratch_path(spark, "ingest")
    broker = FolderBroker(table_path(data_dir, "broker_messages"))
    consumer_config = ConsumerConfig(Subscription(TELEMETRY_TOPICS), start="earliest")
    sink = _destination(spark, scratch_dir)
    ingest_stream(
        spark, broker, consumer_config, sink, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return sink.store.read().select(*RECORD_COORDINATES, *_STORED_COLUMNS)


def resume_ingest_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "ingest"
) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets and report progress per partition."""
    scratch_dir = new_scratch_path(spark, "resume")
    return resume_group(
        read_table(spark, data_dir, "offset_commits"),
        group_id,
        FolderBroker(table_path(data_dir, "broker_messages")),
        _destination(spark, scratch_dir),
        positions=f"{scratch_dir}/positions",
        checkpoint=f"{scratch_dir}/checkpoint",
    ).result()


def backfill_missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing documents from retained broker records into a working copy of the store."""
    scratch_dir = new_scratch_path(spark, "backfill")
    maintenance.restore_dump(
        spark, table_path(data_dir, "stored_documents"), f"{scratch_dir}/store"
    )
    records = read_table(spark, data_dir, "broker_messages")
    return maintenance.backfill(records, _destination(spark, scratch_dir))


def relay_live_topics_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish records to a consumer that starts at the latest offsets and return counts per topic.

    The broker and store are file-backed here. ``plugtide relay`` runs the same job on Kafka and MongoDB.
    """
    scratch_dir = new_scratch_path(spark, "relay")
    broker = FolderBroker(f"{scratch_dir}/messages", ProducerConfig(compression="zstd"))
    sink = _destination(spark, scratch_dir)
    records = read_table(spark, data_dir, "broker_messages")
    relay(records, broker, sink, f"{scratch_dir}/checkpoint")

    def count_by_topic(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("topic").agg(F.count("*").alias(count_col))

    return (
        count_by_topic(broker.records(spark), "published")
        .join(count_by_topic(sink.store.read(), "stored"), "topic", "left")
        .join(count_by_topic(sink.rejects.read(), "rejected"), "topic", "left")
        .fillna(0)
    )


def ingest_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest single-document requests with defaults applied and return their ids and shards."""
    store = open_store(spark, new_scratch_path(spark, "store"))
    insert_result = requests.ingest_single(
        read_table(spark, data_dir, "ingest_requests"), store
    )
    return insert_result.documents.select("request_id", *_STORED_COLUMNS)


def ingest_bulk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each bulk request's objects with defaults applied and return their ids and shards."""
    store = open_store(spark, new_scratch_path(spark, "store"))
    insert_result = requests.ingest_bulk(
        read_table(spark, data_dir, "ingest_requests"), store
    )
    return insert_result.documents.select("request_id", "item_no", *_STORED_COLUMNS)


def bulk_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and inserted document count for each bulk request."""
    return intake.bulk_receipts(read_table(spark, data_dir, "ingest_requests"))


def quarantine_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bodies and bulk items that produce no document, recording the request and reason."""
    ingest_requests = read_table(spark, data_dir, "ingest_requests")
    return requests.quarantine_content(
        ingest_requests, new_scratch_path(spark, "quarantine")
    )
