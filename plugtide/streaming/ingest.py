"""Exactly-once ingestion from broker topics into the document store."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plugtide.functions.times import SECONDS_PER_MINUTE, floor_time, utc_date
from plugtide.operators.intake import records_to_documents
from plugtide.operators.normalize import find_rejects, summarize_partition_ingest
from plugtide.operators.offsets import GROUP_PARTITION, latest_committed_offsets
from plugtide.operators.shards import DEFAULT_SHARDS
from plugtide.operators.topics import value_bytes
from plugtide.schemas import (
    OFFSET_COMMITS_SCHEMA,
    RECORD_COORDINATES,
    REJECTED_RECORDS_SCHEMA,
    TOPIC_PARTITION,
)
from plugtide.session import CODEGEN_DEFAULTS, overridden
from plugtide.sources.broker import Broker, ConsumerConfig
from plugtide.sources.store import Store, open_store
from plugtide.sources.tables import BatchId, KeyedTable, VersionedTable
from plugtide.streaming.runner import LiveTable, for_each_batch, materialize_aggregate


def open_rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the dead-letter table of rejected records, keyed so that redelivered records are stored once."""
    return KeyedTable(
        spark, path, REJECTED_RECORDS_SCHEMA, RECORD_COORDINATES, utc_date("arrived_at")
    )


@dataclass(frozen=True)
class IngestSink:
    """A sink that routes consumed records to the document store or the rejects table."""

    store: Store
    rejects: KeyedTable
    shards: Sequence[str] = DEFAULT_SHARDS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        store_location: str,
        rejects_path: str,
        shards: Sequence[str] = DEFAULT_SHARDS,
    ):
        """Create a sink from the locations of its document store and rejects table."""
        return cls(
            open_store(spark, store_location),
            open_rejects_table(spark, rejects_path),
            shards,
        )

    def write(self, records: DataFrame, batch: BatchId | None = None) -> None:
        """Write each record to the document store or the rejects table. Reads ``records`` twice."""
        # If codegen fused a promoted store's typed columns into one method, the JVM would not JIT-compile it.
        with overridden(records.sparkSession, CODEGEN_DEFAULTS):
            self.store.append(records_to_documents(records, self.shards), batch)
        self.rejects.upsert(find_rejects(records), batch)


def ingest_stream(
    spark: SparkSession,
    broker: Broker,
    consumer: ConsumerConfig,
    destination: IngestSink,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest every record from the subscribed topics, regardless of schema or lateness.

    Nothing is buffered between micro-batches. An interrupted batch is reprocessed on restart without
    duplicating the records that were already written.
    """

    def write_batch(records: DataFrame, batch: BatchId) -> None:
        with broker.rereading(records):
            destination.write(records, batch)

    return for_each_batch(
        broker.subscribe(spark, consumer, checkpoint), write_batch, checkpoint, every
    )


class ResumedConsumerGroup(NamedTuple):
    """A resumed consumer group's running query, starting offsets and log of new offset commits."""

    query: StreamingQuery
    began_at: DataFrame
    log: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return record counts and offsets per resumed partition."""
        self.query.awaitTermination()
        return (
            self.began_at.withColumnRenamed("next_offset", "resumed_at")
            .join(self.log.read(), [*GROUP_PARTITION, "committed_at"], "left")
            .groupBy(*TOPIC_PARTITION, "resumed_at")
            .agg(
                F.expr("coalesce(sum(stored), 0)").alias("stored"),
                F.expr("coalesce(sum(rejected), 0)").alias("rejected"),
                F.expr("coalesce(max(next_offset), resumed_at)").alias("next_offset"),
            )
        )


def resume_group(
    commits: DataFrame,
    group_id: str,
    broker: Broker,
    destination: IngestSink,
    positions: str,
    checkpoint: str,
    consumer: ConsumerConfig = ConsumerConfig(),
    every: str | None = None,
) -> ResumedConsumerGroup:
    """Resume a stopped consumer group from its committed offsets.

    After each batch is written, its new offsets are appended to the table at ``positions``. These take
    precedence over ``commits``, so a restart writes no duplicates even without the checkpoint.
    """
    spark = commits.sparkSession
    offset_log = VersionedTable(
        spark, positions, f"{OFFSET_COMMITS_SCHEMA}, stored bigint, rejected bigint"
    )
    start_commits_table = VersionedTable(
        spark, f"{checkpoint}/began_at", OFFSET_COMMITS_SCHEMA
    )
    if not start_commits_table.exists():
        history = commits.unionByName(offset_log.read().drop("stored", "rejected"))
        # All commits in this run share one timestamp, later than any previous commit. Ties resolve to
        # the highest offset, so batches that arrive out of offset order cannot rewind the group.
        start_commits_table.append(
            latest_committed_offsets(
                history.filter(F.col("group_id") == group_id)
            ).selectExpr(
                *GROUP_PARTITION,
                "current_offset AS next_offset",
                "greatest(now(), committed_at + INTERVAL 1 MICROSECOND) AS committed_at",
            )
        )
    start_commits = start_commits_table.read()

    def write_batch(records: DataFrame, batch: BatchId) -> None:
        with broker.rereading(records):
            destination.write(records, batch)
            commit_times = start_commits.select(*TOPIC_PARTITION, "committed_at")
            partition_stats = summarize_partition_ingest(records).join(
                commit_times, list(TOPIC_PARTITION), "left"
            )
            commit_cols = {
                "group_id": F.lit(group_id),
                "committed_at": F.coalesce("committed_at", F.now()),
            }
            offset_log.append(partition_stats.withColumns(commit_cols), batch)

    offsets = start_commits.select(
        *TOPIC_PARTITION, F.col("next_offset").alias("start_offset")
    )
    stream = broker.subscribe(spark, replace(consumer, offsets=offsets), checkpoint)
    return ResumedConsumerGroup(
        for_each_batch(stream, write_batch, checkpoint, every),
        start_commits,
        offset_log,
    )


def topic_throughput(
    records: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a live table of record and byte counts per topic per minute."""
    throughput = records.groupBy(
        "topic", floor_time("arrived_at", SECONDS_PER_MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("records"),
        value_bytes(),
        F.count_if(F.isnull("msg_value")).alias("null_values"),
    )
    return materialize_aggregate(
        throughput, ["topic", "minute_start"], folder, every, by_day_of="minute_start"
    )
