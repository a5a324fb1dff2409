"""Test the Kafka and MongoDB endpoints against fake data sources backed by local files.

These tests verify the options and rows passed to a connector. They do not run the real connectors.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import datasource

from plugtide.errors import DataError
from plugtide.operators.inspection import latest
from plugtide.operators.shards import count_shards
from plugtide.operators.topics import Subscription
from plugtide.plans import maintenance
from plugtide.plans.end_to_end import relay
from plugtide.plans.energy import analyze_energy
from plugtide.schemas import BROKER_MESSAGES_SCHEMA
from plugtide.sources.broker import (
    ConsumerConfig,
    ProducerConfig,
    FolderBroker,
    KafkaBroker,
    open_broker,
)
from plugtide.sources.mongo import MongoDatabase
from plugtide.sources.store import read_documents
from plugtide.streaming.ingest import IngestSink
from tests.support import assert_same_rows, at


def make_fake_data_source(format_name, root):
    """Build a data source that stores rows and their write options as JSON files per collection.

    All definitions are local so that they are pickled by value for Spark's Python workers.
    """
    import uuid
    from datetime import datetime

    def get_collection_dir(options):
        return Path(
            root, options.get("database", "broker"), options.get("collection", "log")
        )

    def read_stored_rows(options):
        files = sorted(
            get_collection_dir(options).glob("*.json"),
            key=lambda file: file.stat().st_mtime_ns,
        )
        return [row for file in files for row in json.loads(file.read_text())["rows"]]

    class Endpoint:
        def __init__(self, options, schema):
            self.options = dict(options)
            self.names = schema.names

    class Writer(Endpoint, datasource.DataSourceWriter):
        def write(self, iterator):
            content = {
                "options": self.options,
                "rows": [row.asDict() for row in iterator],
            }
            text = json.dumps(
                content, default=lambda v: v.hex() if hasattr(v, "hex") else str(v)
            )
            get_collection_dir(self.options).mkdir(parents=True, exist_ok=True)
            (get_collection_dir(self.options) / f"{uuid.uuid4()}.json").write_text(text)
            return datasource.WriterCommitMessage()

    class Reader(Endpoint, datasource.DataSourceReader):
        def read(self, partition):
            for row in read_stored_rows(self.options):
                if "aggregation.pipeline" in self.options:
                    row = {"doc_id": row.pop("_id"), "doc": json.dumps(row)}
                yield tuple(map(row.get, self.names))

    class LogReader(Endpoint, datasource.DataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def latestOffset(self):
            return {"next": len(read_stored_rows(self.options))}

        def partitions(self, start, end):
            return [datasource.InputPartition(slice(start["next"], end["next"]))]

        def read(self, partition):
            for offset, row in list(enumerate(read_stored_rows(self.options)))[
                partition.value
            ]:
                key = bytes.fromhex(row["key"])
                value = bytes.fromhex(row["value"])
                yield key, value, row["topic"], 0, offset, datetime(2025, 3, 3)

    class Source(datasource.DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp"
            )

        def writer(self, schema, overwrite):
            return Writer(self.options, schema)

        def reader(self, schema):
            return Reader(self.options, schema)

        def streamReader(self, schema):
            return LogReader(self.options, schema)

    return Source


def read_written_output(output_dir):
    parts = [json.loads(file.read_text()) for file in output_dir.glob("*.json")]
    return parts and parts[0]["options"], [
        row for part in parts for row in part["rows"]
    ]


class FakeMongoServer:
    """Emulate the MongoDB commands used by the library on top of the fake data source's files."""

    def __init__(self, root):
        self.root = root

    def documents(self, database, collection):
        return read_written_output(self.root / database / collection)[1]

    def store(self, database, collection, documents):
        (self.root / database / collection).mkdir(parents=True, exist_ok=True)
        (self.root / database / collection / "all.json").write_text(
            json.dumps({"options": {}, "rows": documents})
        )

    def run(self, database, command):
        (command_name, collection), *_ = command.items()
        if command_name == "listCollections":
            collections = [
                {"name": collection_dir.name}
                for collection_dir in self.root.glob(f"{database}/*")
            ]
            return {"cursor": {"id": 0, "firstBatch": collections}}
        rows = self.documents(database, collection)
        if command_name == "aggregate":
            match_stage, _, output_stage = command["pipeline"]
            target = output_stage.get("$out") or output_stage["$merge"]["into"]
            existing_docs = (
                [] if "$out" in output_stage else self.documents(database, target)
            )
            new_docs = [
                json.loads(r["doc"]) | {"_id": r["doc_id"]}
                for r in rows
                if r.items() >= match_stage["$match"].items()
            ]
            self.store(
                database,
                target,
                list(
                    {
                        document["_id"]: document
                        for document in existing_docs + new_docs
                    }.values()
                ),
            )
        return {"values": list({row["shard"] for row in rows})}


@pytest.fixture
def server(spark, tmp_path, monkeypatch):
    server = FakeMongoServer(tmp_path)
    spark.dataSource.register(make_fake_data_source("mongodb", str(tmp_path)))
    monkeypatch.setattr(
        MongoDatabase,
        "command",
        lambda database, _, command: server.run(database.name, command),
    )
    return server


def test_open_broker_selects_type_by_uri_scheme():
    assert open_broker("kafka://a:9092,b:9092") == KafkaBroker("a:9092,b:9092")
    assert open_broker("hdfs:///messages") == FolderBroker("hdfs:///messages")


@pytest.mark.parametrize(
    ("subscription", "expected"),
    [
        (
            Subscription.of(r"air\.|power$", "a,b"),
            {"subscribePattern": r"(?:air\.|power$).*"},
        ),
        (Subscription.of(topics=" a,,b "), {"subscribe": "a,b"}),
        (Subscription(), {"subscribePattern": "(?:).*"}),
    ],
)
def test_subscription_pattern_takes_precedence_over_topic_list(subscription, expected):
    options = KafkaBroker("a:1").consumer_options(
        ConsumerConfig(subscription, batch_size=20)
    )
    common_options = {"startingOffsets": "latest", "maxOffsetsPerTrigger": "20"}
    assert options == {"kafka.bootstrap.servers": "a:1"} | common_options | expected


def test_resumed_consumer_preserves_subscription_and_uncommitted_partitions(
    frame, monkeypatch
):
    partitions = [("a", 0), ("a", 1), ("a", 2), ("b", 0), ("other", 0)]
    monkeypatch.setattr(KafkaBroker, "partitions", lambda *_: partitions)
    rows = [("a", 1, 2**40), ("a", 0, 5), ("other", 0, 1), ("deleted", 0, 1)]
    offsets_df = frame(rows, "topic string, partition_no bigint, start_offset bigint")
    consumer_config = ConsumerConfig(
        Subscription.of(topics="a,b,deleted"), offsets=offsets_df
    )
    options = KafkaBroker("a:1").consumer_options(consumer_config)
    assert options["subscribe"] == "a,b,deleted" and "assign" not in options
    assert json.loads(options["startingOffsets"]) == {
        "a": {"0": 5, "1": 2**40, "2": -1},
        "b": {"0": -1},
    }


def test_rejects_invalid_start_position():
    with pytest.raises(ValueError, match="start"):
        ConsumerConfig(start="yesterday")


def test_parses_database_from_uri_and_omits_password_from_repr():
    # The username and password are dummy test credentials.
    database = MongoDatabase("mongodb://nobody:made-up@a:1,b:2/plant?authSource=admin")
    assert database.options("c")["database"] == "plant"
    assert "made-up" not in repr(database)
    assert MongoDatabase("mongodb://a:1").options("c")["database"] == "sensors"


def test_relays_records_through_kafka_to_mongodb(
    spark, frame, server, tmp_path, monkeypatch
):
    monkeypatch.setattr(KafkaBroker, "source_format", "stand_in_broker")
    spark.dataSource.register(make_fake_data_source("stand_in_broker", str(tmp_path)))
    reading = {"house_id": 1, "household_id": 2, "plug_id": 3, "property": 1}
    payloads = [
        json.dumps(reading | {"value": value}).encode() for value in (10.0, "30")
    ]
    records_df = frame(
        [("t", 0, 0, b"k", p, at(0)) for p in [*payloads, b"text"]],
        BROKER_MESSAGES_SCHEMA,
    )

    broker = KafkaBroker("a:1", ProducerConfig(acks="1", retries=2, compression="zstd"))
    sink = IngestSink.at(
        spark, "mongodb://db/plant", str(tmp_path / "rejects"), ["only"]
    )
    relay(records_df, broker, sink, str(tmp_path / "checkpoint"))

    options, messages = read_written_output(tmp_path / "broker" / "log")
    assert len(messages) == 3
    expected_options = {
        "kafka.acks": "1",
        "kafka.retries": "2",
        "kafka.compression.type": "zstd",
    }
    assert options.items() >= expected_options.items()
    documents = server.documents("plant", "only")
    assert [document["sensorType"] for document in documents] == ["k"] * 3
    assert len({document["_id"] for document in documents}) == 3

    latest_df = latest(read_documents(spark, "mongodb://db/plant"), 1)
    assert latest_df.first().doc_id == max(document["_id"] for document in documents)

    summary_df = analyze_energy(
        spark, "mongodb://db/plant", "only,unused", "mongodb://db"
    )
    assert_same_rows(summary_df, [(1, 0, 20.0, None)])
    _, plug_loads = read_written_output(tmp_path / "analytics" / "avg_load_per_plug")
    assert plug_loads == [
        {"house_id": 1, "household_id": 2, "plug_id": 3, "avg_load": 20.0}
    ]


def test_maintenance_covers_all_database_collections(spark, server):
    shard_names = ["readings", "readings_shard1", "readings_shard6"]
    for name in [*shard_names, "system.views"]:
        server.store("old", name, [{"_id": name, "source": "lab"}])
    for name in ("readings_shard2", "readings_shard6", "notes"):
        server.store("new", name, [{"_id": "stale"}])

    copied_df = maintenance.copy_shards(spark, "mongodb://db/old", "mongodb://db/new")
    assert_same_rows(
        count_shards(copied_df),
        [("notes", 1), ("readings_shard1", 1), ("readings_shard6", 1)],
    )
    assert server.documents("new", "readings_shard6") == [
        {"_id": "readings_shard6", "source": "lab"}
    ]

    resharded_df = maintenance.reshard(
        spark, "mongodb://db/old", "mongodb://db/even", ["only"]
    )
    assert_same_rows(
        resharded_df.select("old_shard"), [(name,) for name in shard_names]
    )
    assert len(server.documents("even", "only")) == 3
    with pytest.raises(DataError, match="into another"):
        maintenance.reshard(spark, "mongodb://db/old", "mongodb://db/old", ["only"])
