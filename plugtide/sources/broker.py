"""Message brokers backed by a Kafka cluster or a directory of Parquet files.

Both accept ``topic``, ``key`` and ``value``, and return records matching ``BROKER_MESSAGES_SCHEMA``.
"""

import json
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plugtide.operators.offsets import end_offsets
from plugtide.operators.skew import broadcast_if_small
from plugtide.operators.topics import Subscription, filter_topics
from plugtide.schemas import BROKER_MESSAGES_SCHEMA, RECORD_COORDINATES, TOPIC_PARTITION
from plugtide.scratch import cached
from plugtide.sources.dataset import stream_files
from plugtide.sources.filesystem import Folder
from plugtide.sources.tables import VersionedTable

KAFKA_SCHEME = "kafka://"
START_POSITIONS = ("earliest", "latest")
COMPRESSIONS = ("none", "gzip", "lz4", "snappy", "zstd")
MESSAGE_COLUMNS = ("topic", "key", "value")

# Sentinel offsets that the Kafka connector uses for each start position.
_KAFKA_POSITIONS = {"earliest": -2, "latest": -1}
_START_OFFSETS_SCHEMA = "topic string, partition_no bigint, start_offset bigint"


@dataclass(frozen=True)
class ProducerConfig:
    """Producer delivery settings. ``FolderBroker`` uses only ``compression``."""

    acks: str = "all"
    linger_ms: int = 50
    retries: int = 5
    compression: str | None = None


@dataclass(frozen=True)
class ConsumerConfig:
    """Consumer settings, including where to start when there is no checkpoint.

    ``offsets`` holds a ``start_offset`` for some topic partitions, and takes precedence over ``start``.
    ``batch_size`` limits a micro-batch: in records for ``KafkaBroker``, in files for ``FolderBroker``.
    """

    subscription: Subscription = Subscription()
    start: str = "latest"
    batch_size: int | None = None
    offsets: DataFrame | None = None

    def __post_init__(self):
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker with at-least-once publishing. Requires Spark's Kafka connector at run time."""

    servers: str
    delivery: ProducerConfig = ProducerConfig()

    source_format: ClassVar[str] = "kafka"

    def producer_options(self) -> dict[str, str]:
        """Return the connector's producer options. A single in-flight request preserves order on retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": self.delivery.acks,
            "kafka.linger.ms": str(self.delivery.linger_ms),
            "kafka.retries": str(self.delivery.retries),
            "kafka.compression.type": self.delivery.compression or "none",
            "kafka.max.in.flight.requests.per.connection": "1",
        }

    def partitions(self, spark: SparkSession) -> list[tuple[str, int]]:
        """List all topic partitions in the cluster, using the admin client bundled with the connector."""
        properties = spark._jvm.java.util.Properties()
        properties.put("bootstrap.servers", self.servers)
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            topics = (
                admin.describeTopics(admin.listTopics().names().get())
                .allTopicNames()
                .get()
            )
            return [
                (topic, partition)
                for topic in topics
                for partition in range(topics[topic].partitions().size())
            ]
        finally:
            admin.close()

    def _starting_offsets(self, config: ConsumerConfig) -> str:
        """Build ``startingOffsets``. The connector requires offsets for exactly the currently subscribed partitions."""
        spark = config.offsets.sparkSession
        start_offsets = {}
        all_partitions = spark.createDataFrame(
            self.partitions(spark), "topic string, partition_no bigint"
        )
        offsets = filter_topics(all_partitions, config.subscription).join(
            config.offsets, list(TOPIC_PARTITION), "left"
        )
        for row in offsets.fillna(
            {"start_offset": _KAFKA_POSITIONS[config.start]}
        ).collect():
            start_offsets.setdefault(row.topic, {})[row.partition_no] = row.start_offset
        return json.dumps(start_offsets) if start_offsets else config.start

    def consumer_options(self, config: ConsumerConfig) -> dict[str, str]:
        """Return the connector's consumer options. Partitions and topics created later are also consumed."""
        start = (
            config.start if config.offsets is None else self._starting_offsets(config)
        )
        options = {"kafka.bootstrap.servers": self.servers, "startingOffsets": start}
        if config.batch_size:
            options["maxOffsetsPerTrigger"] = str(config.batch_size)
        subscription = config.subscription
        if subscription.topics and not subscription.pattern:
            return options | {"subscribe": ",".join(subscription.topics)}
        # Kafka matches a pattern against the full topic name, whereas a subscription matches only a prefix.
        return options | {"subscribePattern": f"(?:{subscription.pattern or ''}).*"}

    def publish(self, messages: DataFrame) -> None:
        """Send the messages and wait until they are acknowledged."""
        writer = messages.select(*MESSAGE_COLUMNS).write
        writer.save(format=self.source_format, mode="append", **self.producer_options())

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that sends the messages to Kafka."""
        writer = messages.select(*MESSAGE_COLUMNS).writeStream
        return writer.format(self.source_format).options(**self.producer_options())

    def subscribe(
        self, spark: SparkSession, config: ConsumerConfig, checkpoint: str
    ) -> DataFrame:
        """Stream records from the subscribed topics. A skewed partition is split across several tasks."""
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return reader.load(
            format=self.source_format, **self.consumer_options(config)
        ).selectExpr(
            "topic",
            "CAST(partition AS bigint) AS partition_no",
            "offset AS msg_offset",
            "key AS msg_key",
            "value AS msg_value",
            "timestamp AS arrived_at",
        )

    def rereading(self, batch: DataFrame) -> AbstractContextManager:
        """Return a context manager that caches a micro-batch, so repeated reads fetch it only once."""
        return cached(batch)


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by Parquet files of published messages or archived broker records.

    Archived records keep their topic, partition and offset. For published messages, each file is a partition,
    the row index is the offset and the file modification time is the arrival time.
    """

    path: str
    delivery: ProducerConfig = ProducerConfig()

    _file_schema: ClassVar[str] = f"{BROKER_MESSAGES_SCHEMA}, key binary, value binary"

    def publish(self, messages: DataFrame) -> None:
        """Append the messages to the directory."""
        if Folder(messages.sparkSession, self.path).has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a stream; readers would not see an append"
            )
        writer = messages.select(*MESSAGE_COLUMNS).write
        writer.parquet(self.path, "append", compression=self.delivery.compression)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends the messages exactly once."""
        writer = messages.select(*MESSAGE_COLUMNS).writeStream.format("parquet")
        if self.delivery.compression:
            writer = writer.option("compression", self.delivery.compression)
        return writer.option("path", self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the directory."""
        return self._as_records(spark.read.schema(self._file_schema).parquet(self.path))

    def subscribe(
        self, spark: SparkSession, config: ConsumerConfig, checkpoint: str
    ) -> DataFrame:
        """Stream records from the subscribed topics.

        A micro-batch is often one file, and Spark cannot split a row group. The raw records are therefore
        repartitioned across all cores; the shuffle costs far less than parsing them.
        """
        records = self._unread(spark, config, checkpoint)
        return records.repartition(
            spark.sparkContext.defaultParallelism, *RECORD_COORDINATES
        )

    def _unread(
        self, spark: SparkSession, config: ConsumerConfig, checkpoint: str
    ) -> DataFrame:
        """Stream from the start offsets. As with Kafka, they are resolved once and stored with the checkpoint."""
        raw_df = stream_files(spark, self.path, self._file_schema, config.batch_size)
        records = filter_topics(self._as_records(raw_df), config.subscription)

        offsets_table = VersionedTable(
            spark, f"{checkpoint}/start_offsets", _START_OFFSETS_SCHEMA
        )
        is_first_run = not offsets_table.exists() and not Folder(spark, checkpoint).has(
            "metadata"
        )
        if is_first_run and (config.start == "latest" or config.offsets is not None):
            offsets_table.append(self._start_offsets(spark, config))
        if not offsets_table.exists():
            return records
        offsets = broadcast_if_small(offsets_table.read())
        same_partition = [records[key] == offsets[key] for key in TOPIC_PARTITION]
        return records.join(
            offsets,
            [*same_partition, records.msg_offset < offsets.start_offset],
            "anti",
        )

    def rereading(self, batch: DataFrame) -> AbstractContextManager:
        """Return a no-op context manager for reusing a micro-batch. Files are cheaper to reread than to cache."""
        return nullcontext(batch)

    def _start_offsets(self, spark: SparkSession, config: ConsumerConfig) -> DataFrame:
        if config.start == "earliest":
            return config.offsets
        latest_offsets = end_offsets(self.records(spark)).withColumnRenamed(
            "end_offset", "start_offset"
        )
        if config.offsets is None:
            return latest_offsets
        default_offsets = latest_offsets.join(
            config.offsets, list(TOPIC_PARTITION), "anti"
        )
        return config.offsets.unionByName(default_offsets)

    @staticmethod
    def _as_records(raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(
            "topic",
            "coalesce(partition_no, shiftrightunsigned(xxhash64(_metadata.file_name), 1)) "
            "AS partition_no",
            "coalesce(msg_offset, _metadata.row_index) AS msg_offset",
            "coalesce(msg_key, key) AS msg_key",
            "coalesce(msg_value, value) AS msg_value",
            "coalesce(arrived_at, _metadata.file_modification_time) AS arrived_at",
        )


Broker = KafkaBroker | FolderBroker


def open_broker(
    location: str, producer_config: ProducerConfig = ProducerConfig()
) -> Broker:
    """Return a ``KafkaBroker`` for ``kafka://host:port,host:port``, or a ``FolderBroker`` for any other location."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(location.removeprefix(KAFKA_SCHEME), producer_config)
    return FolderBroker(location, producer_config)
