"""Tests for ingesting broker records and client requests into the document store."""

import json
import random
import threading
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from plugtide.operators.intake import (
    bulk_requests_to_documents,
    build_document_id,
    records_to_documents,
    single_requests_to_documents,
)
from plugtide.operators.normalize import find_rejects
from plugtide.operators.shards import DEFAULT_SHARDS
from plugtide.operators.topics import Subscription
from plugtide.plans import maintenance, requests
from plugtide.queries import ingest as queries
from plugtide.schemas import (
    BROKER_MESSAGES_SCHEMA,
    INGEST_REQUESTS_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    RECORD_COORDINATES,
)
from plugtide.scratch import materialize
from plugtide.sources.broker import ConsumerConfig, FolderBroker
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.filesystem import Folder
from plugtide.sources.store import DocumentStore
from plugtide.sources.tables import BatchId, KeyedTable
from plugtide.streaming.ingest import IngestSink, ingest_stream, resume_group
from plugtide.streaming.runner import run_until
from tests.brute_force import (
    INVALID_JSON,
    BrokerRecord,
    extract_promoted_fields,
    group_by_key,
    extract_lineage,
    only,
    parse_strict_json,
    with_defaults,
)
from tests.support import (
    assert_same_json,
    assert_same_rows,
    at,
    collect_rows,
    read_table_rows,
    write_rows,
)

# Synthetic payload whose `_meta` is not an object, so lineage metadata cannot be added.
UNSTORABLE_PAYLOAD = b'{"_meta": 1}'


def load_broker_records(data_dir):
    return list(map(BrokerRecord, read_table_rows(data_dir, "broker_messages")))


def load_requests(route, data_dir):
    rows = read_table_rows(data_dir, "ingest_requests")
    return [
        (n, parse_strict_json(body), arrived_at)
        for n, row_route, body, arrived_at in rows
        if row_route == route
    ]


def assert_stored(stored_df, expected):
    """Assert that the stored rows match ``{key: (document before defaults, arrival time)}``."""
    rows = collect_rows(stored_df)
    assert Counter(row[:-6] for row in rows) == Counter(expected.keys())
    for row in rows:
        document = with_defaults(*expected[row[:-6]])
        assert_same_json(json.loads(row[-3]), document)
        assert row[-6:-3] == extract_promoted_fields(document)
    arrival_times = [
        expected[row[:-6]][1] for row in sorted(rows, key=lambda row: row[-2])
    ]
    assert arrival_times == sorted(arrival_times)
    assert len({row[-2] for row in rows}) == len(rows)
    shard_sizes = Counter(row[-1] for row in rows)
    assert set(shard_sizes) == set(DEFAULT_SHARDS)
    assert all(
        abs(size - len(rows) / 5) <= 2 * len(rows) ** 0.5
        for size in shard_sizes.values()
    )


def test_normalizes_all_payload_shapes_to_documents(spark, data_dir):
    accepted = {r.coordinates: r for r in load_broker_records(data_dir) if not r.reason}
    rows = collect_rows(queries.normalize_messages(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(accepted)
    for row in rows:
        record = accepted[row[:3]]
        sensor_type = only({str}, record.document["sensorType"])
        assert row[3:7] == (record.key, record.shape, sensor_type, record.raw_text)
        assert_same_json(json.loads(row[7]), record.document)


def random_json(rng, depth=0):
    """Generate JSON text biased towards keys the pipeline uses, duplicate keys and extreme numbers."""
    keys = [
        "_meta",
        "kafka",
        "topic",
        "sensorType",
        "sensor_type",
        "name",
        "ts",
        "value",
        "plug_id",
    ]
    scalars = [
        "null",
        "true",
        "0",
        "-0.0",
        "2.0",
        "1e-320",
        "0." + "0" * 37 + "1",
        "9" * 38,
        "1.5e300",
    ]
    scalars += [
        '" a "',
        '""',
        '"1e999"',
        '"2025-03-03T00:00:00Z"',
        '"\\u0000\\ud83d\\udd0c"',
    ]
    type_selector = rng.random() + depth / 4
    if type_selector > 0.9:
        return rng.choice(scalars)
    items = [random_json(rng, depth + 1) for _ in range(rng.randrange(5))]
    if type_selector > 0.8:
        return f"[{','.join(items)}]"
    return "{" + ", ".join(f'"{rng.choice(keys)}": {item}' for item in items) + "}"


def test_every_generated_record_is_either_stored_or_rejected(frame):
    rng = random.Random(8)
    wide_payload = json.dumps(
        {f"field {n}": "x" * 40 for n in range(3000)} | {"name": "wide"}
    )
    payloads = [
        *(random_json(rng) for _ in range(3000)),
        wide_payload,
        "[" * 200 + "]" * 200,
    ]
    rows = [
        ("t", 0, n, None, payload.encode(), at(n)) for n, payload in enumerate(payloads)
    ]
    records_df = frame(rows, BROKER_MESSAGES_SCHEMA)
    expected = list(map(BrokerRecord, rows))

    rejected_df = find_rejects(records_df).select(*RECORD_COORDINATES, "reason")
    assert_same_rows(
        rejected_df, [(*r.coordinates, r.reason) for r in expected if r.reason]
    )
    columns = [
        *RECORD_COORDINATES,
        "sensor_type",
        "ts",
        "value",
        "doc",
        "doc_id",
        "shard",
    ]
    expected_docs = {
        r.coordinates: (r.document, r.arrived_at) for r in expected if not r.reason
    }
    assert_stored(
        materialize(records_to_documents(records_df)).select(columns), expected_docs
    )


def test_infers_sensor_type_from_payload_key_or_topic(spark, data_dir):
    expected = [
        (*record.coordinates, *record.inferred)
        for record in load_broker_records(data_dir)
    ]
    assert_same_rows(queries.infer_sensor_types(spark, data_dir), expected)


def test_rejects_records_only_when_lineage_cannot_be_added(spark, data_dir):
    expected = [
        (*r.coordinates, r.reason, r.text)
        for r in load_broker_records(data_dir)
        if r.reason
    ]
    assert_same_rows(queries.rejected_messages(spark, data_dir), expected)


def test_stream_stores_all_valid_records_from_subscribed_topics(spark, data_dir):
    def is_subscribed(topic):
        is_shared_topic = topic in (
            "plug-sensors",
            "sensors",
            "weather",
            "airquality",
            "power",
        )
        return is_shared_topic or topic.startswith(
            ("weather.", "air.", "water.", "light.", "sys.")
        )

    accepted = [
        r
        for r in load_broker_records(data_dir)
        if is_subscribed(r.coordinates[0]) and not r.reason
    ]
    expected = {
        record.coordinates: (record.document, record.arrived_at) for record in accepted
    }
    assert_stored(queries.ingest_messages_stream(spark, data_dir), expected)


def test_single_requests_store_one_document_each(spark, data_dir):
    single_requests = load_requests("/update_data", data_dir)
    expected = {
        (n,): (only({dict}, body) or {}, arrived_at)
        for n, body, arrived_at in single_requests
    }
    assert_stored(queries.ingest_single_requests(spark, data_dir), expected)


def test_bulk_requests_store_one_document_per_object(spark, data_dir):
    expected = {
        (n, item_no): (item, arrived_at)
        for n, body, arrived_at in load_requests("/bulk_update", data_dir)
        for item_no, item in enumerate(only({list}, body) or [])
        if type(item) is dict
    }
    assert_stored(queries.ingest_bulk_requests(spark, data_dir), expected)


def test_bulk_receipts_count_objects_and_reject_non_array_bodies(spark, data_dir):
    expected = [
        (
            (n, "ok", 200, [*map(type, body)].count(dict))
            if type(body) is list
            else (n, "error", 400, None)
        )
        for n, body, _ in load_requests("/bulk_update", data_dir)
    ]
    assert_same_rows(queries.bulk_receipts(spark, data_dir), expected)


def test_invalid_bodies_and_items_are_quarantined(spark, data_dir):
    expected = []
    for n, route, body, _ in read_table_rows(data_dir, "ingest_requests"):
        value, expected_type = parse_strict_json(body), {
            "/update_data": dict,
            "/bulk_update": list,
        }.get(route)
        if type(value) is not expected_type and (expected_type or body):
            reason = (
                "empty"
                if not body
                else "malformed" if value is INVALID_JSON else "wrong_type"
            )
            expected.append(
                (n, None, route, reason if expected_type else "wrong_route", body, None)
            )
        elif expected_type is list:
            invalid = [
                (item_no, item)
                for item_no, item in enumerate(value)
                if type(item) is not dict
            ]
            expected += [
                (n, item_no, route, "item_not_object", None, json.dumps(item))
                for item_no, item in invalid
            ]
    actual = collect_rows(queries.quarantine_request_bodies(spark, data_dir))
    assert_same_rows(
        [(*row, item and json.dumps(json.loads(item))) for *row, item in actual],
        expected,
    )


def test_bodies_exceeding_parser_limits_are_quarantined_or_stored(
    spark, frame, tmp_path
):
    oversized = ['{"a": ' * 1001 + "1" + "}" * 1001, json.dumps({"k" * 60_000: 1})]
    bodies = [("/update_data", body) for body in oversized] + [
        ("/bulk_update", f"[{{}}, {oversized[0]}]")
    ]
    rows = [
        (n, *request, at(0))
        for n, request in enumerate(
            [*bodies, ("/update_data", f'{{"n": {"7" * 1200}}}')]
        )
    ]
    store = DocumentStore(spark, f"{tmp_path}/store")
    requests.ingest_requests(
        frame(rows, INGEST_REQUESTS_SCHEMA), store, f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("route", "body"), bodies
    )
    assert store.read().filter(f"contains(doc, ':{'7' * 1200}')").count() == 1


def test_json_literals_are_stored_verbatim(frame):
    members = [
        '"value":1e999',
        f'"n":{"1234567890" * 4}1',
        r'"half":"\ud83d"',
        '"price":1.50',
        r'"\u0000":"\u00001"',
    ]
    members_json = ",".join(members)
    bodies = [
        "{" + members_json + extra + "}"
        for extra in ("", ',"_meta":{"x":1}', ',"twice":1,"twice":2')
    ]
    records_df = frame(
        [("t", 0, n, b"\x001", b.encode(), at(0)) for n, b in enumerate(bodies)],
        BROKER_MESSAGES_SCHEMA,
    )
    request_rows = [
        (0, "/update_data", bodies[2], at(0)),
        (1, "/bulk_update", f"[{bodies[0]}]", at(0)),
    ]
    requests_df = frame(request_rows, INGEST_REQUESTS_SCHEMA)
    document_dfs = [
        records_to_documents(records_df),
        single_requests_to_documents(requests_df),
        bulk_requests_to_documents(requests_df),
    ]
    docs = [doc for df in document_dfs for (doc,) in collect_rows(df.select("doc"))]
    assert len(docs) == 5 and docs[0].startswith("{" + members_json)
    assert all(
        member in doc and doc.count("twice") < 2 for doc in docs for member in members
    )
    assert [json.loads(doc)["_meta"]["kafka"]["key"] for doc in docs[:3]] == [
        "\x001"
    ] * 3


def test_bulk_ingest_reports_inserted_count_and_is_idempotent(spark, frame, tmp_path):
    store = DocumentStore(spark, str(tmp_path))
    requests_df = frame(
        [(1, "/bulk_update", '[{"value": 1}, 2, null, {}]', at(0))],
        INGEST_REQUESTS_SCHEMA,
    )
    assert (
        requests.ingest_bulk(requests_df, store, batch=BatchId("monday")).inserted == 2
    )
    assert (
        requests.ingest_bulk(requests_df, store, batch=BatchId("monday")).inserted == 0
    )
    assert store.read().count() == 2


def test_document_ids_sort_by_arrival_time_and_interleave_with_object_ids(frame):
    arrival_times = [
        datetime(year, 1, 1, tzinfo=timezone.utc)
        for year in (1960, 1969, 2025, 2110, 2200)
    ]
    df = frame(
        [(arrived_at, -n) for n, arrived_at in enumerate(arrival_times)],
        "arrival timestamp, n bigint",
    )
    ids = [
        doc_id
        for (doc_id,) in collect_rows(df.select(build_document_id("arrival", ["n"])))
    ]
    assert ids == sorted(ids)
    epoch_seconds = int(arrival_times[2].timestamp())
    assert (
        f"{epoch_seconds - 1:08x}{'f' * 16}"
        < ids[2]
        < f"{epoch_seconds + 1:08x}{'0' * 16}"
    )


def test_consumer_group_resumes_from_latest_committed_offsets(spark, data_dir):
    commits = sorted(
        read_table_rows(data_dir, "offset_commits"), key=lambda row: (row[4], row[3])
    )
    committed_offsets = {row[1:3]: row[3] for row in commits if row[0] == "ingest"}
    records = load_broker_records(data_dir)
    expected = []
    for partition, start_offset in committed_offsets.items():
        consumed = [
            r
            for r in records
            if r.coordinates[:2] == partition and r.coordinates[2] >= start_offset
        ]
        num_rejected = sum(bool(record.reason) for record in consumed)
        end_offset = max(
            (record.coordinates[2] + 1 for record in consumed), default=start_offset
        )
        expected.append(
            (
                *partition,
                start_offset,
                len(consumed) - num_rejected,
                num_rejected,
                end_offset,
            )
        )
    assert_same_rows(queries.resume_ingest_from_commits(spark, data_dir), expected)


def test_backfill_counts_existing_rejected_and_added_records(spark, data_dir):
    stored_coordinates = {
        extract_lineage(doc)
        for _, _, doc in read_table_rows(data_dir, "stored_documents")
    }
    statuses_by_partition = group_by_key(
        (
            r.coordinates[:2],
            (
                "old"
                if r.coordinates in stored_coordinates
                else "bad" if r.reason else "new"
            ),
        )
        for r in load_broker_records(data_dir)
    )
    expected = [
        (*key, *map(statuses.count, ["old", "bad", "new"]))
        for key, statuses in statuses_by_partition.items()
    ]
    assert_same_rows(queries.backfill_missing_documents(spark, data_dir), expected)


def test_relay_stores_or_rejects_every_record(spark, data_dir):
    reject_flags = group_by_key(
        (r.coordinates[0], bool(r.reason)) for r in load_broker_records(data_dir)
    )
    expected = [
        (topic, len(flags), flags.count(False), flags.count(True))
        for topic, flags in reject_flags.items()
    ]
    assert_same_rows(queries.relay_live_topics_to_database(spark, data_dir), expected)


@pytest.fixture
def destination(spark, tmp_path):
    return IngestSink.at(spark, str(tmp_path / "store"), str(tmp_path / "rejects"))


@pytest.fixture
def broker(tmp_path):
    return FolderBroker(str(tmp_path / "topics"))


def write_broker_messages(broker, *offsets, topic="t", value=b"1"):
    rows = [(topic, 0, offset, b"k\xff", value, at(0)) for offset in offsets]
    write_rows(
        f"{broker.path}/{topic}-{offsets[0]}.parquet", rows, BROKER_MESSAGES_SCHEMA
    )


def stored_offsets(destination):
    return sorted(
        offset for (offset,) in destination.store.read().select("msg_offset").collect()
    )


def test_backfill_is_idempotent(spark, awkward_dir, destination):
    rows_before = read_table_rows(awkward_dir, "stored_documents")
    maintenance.restore_dump(
        spark, table_path(awkward_dir, "stored_documents"), destination.store.path
    )
    for _ in range(2):
        report_df = maintenance.backfill(
            read_table(spark, awkward_dir, "broker_messages"), destination
        )
    assert report_df.filter("added > 0").isEmpty()

    stored_coordinates = {extract_lineage(doc) for _, _, doc in rows_before}
    missing = [
        record
        for record in load_broker_records(awkward_dir)
        if record.coordinates not in stored_coordinates
    ]
    rows_after = collect_rows(destination.store.read())
    added = {
        extract_lineage(doc): json.loads(doc)
        for _, _, doc in set(rows_after) - set(rows_before)
    }
    accepted = [record for record in missing if not record.reason]
    assert added == {
        r.coordinates: with_defaults(r.document, r.arrived_at) for r in accepted
    }
    assert len(rows_after) == len(rows_before) + len(added)
    rejected_df = destination.rejects.read().select(*RECORD_COORDINATES)
    assert_same_rows(
        rejected_df, [record.coordinates for record in missing if record.reason]
    )


def test_partially_written_batch_is_retried_without_duplicates(
    spark, broker, destination, tmp_path, monkeypatch
):
    def run_stream():
        consumer = ConsumerConfig(start="earliest", batch_size=1)
        query = ingest_stream(
            spark, broker, consumer, destination, str(tmp_path / "checkpoint")
        )
        query.awaitTermination()
        return query

    write_broker_messages(broker, 0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", None)
        run_stream()
    assert stored_offsets(destination) == [0, 1]

    write_broker_messages(broker, 2, value=UNSTORABLE_PAYLOAD)
    write_broker_messages(broker, 3)
    assert run_stream().lastProgress["batchId"] == 2
    assert stored_offsets(destination) == [0, 1, 3]
    expected = [("t", 0, 2, "meta_not_object", b"k\xff", UNSTORABLE_PAYLOAD, at(0))]
    assert_same_rows(destination.rejects.read(), expected)


def test_latest_offsets_are_resolved_only_on_first_start(
    spark, broker, destination, tmp_path
):
    consumer = ConsumerConfig(Subscription.of(pattern="t|new", topics="other"))
    checkpoint = str(tmp_path / "checkpoint")
    write_broker_messages(broker, 0, 1)
    query = ingest_stream(
        spark, broker, consumer, destination, checkpoint, every="1 second"
    )
    query.processAllAvailable()
    query.stop()

    write_broker_messages(broker, 2)
    write_broker_messages(broker, 7, topic="new.sensor")
    write_broker_messages(broker, 9, topic="other")
    ingest_stream(spark, broker, consumer, destination, checkpoint).awaitTermination()
    assert stored_offsets(destination) == [2, 7]


def test_shutdown_flushes_records_received_since_last_trigger(
    spark, broker, destination, tmp_path
):
    stop_event = threading.Event()
    consumer = ConsumerConfig(start="earliest")

    def start_query(every):
        query = ingest_stream(
            spark, broker, consumer, destination, str(tmp_path / "checkpoint"), every
        )
        if every:
            while not query.lastProgress:
                query.awaitTermination(0.1)
            write_broker_messages(broker, 1)
            stop_event.set()
        return query

    write_broker_messages(broker, 0)
    run_until(stop_event, start_query, every="1 day")
    assert stored_offsets(destination) == [0, 1]
    assert not spark.streams.active


def test_resumes_from_saved_offsets_with_new_checkpoint(
    frame, broker, destination, tmp_path, monkeypatch
):
    far_future = at(200 * 365 * 86_400)
    commits_df = frame(
        [("g", "t", 0, 9, at(0)), ("g", "t", 0, 2, far_future)], OFFSET_COMMITS_SCHEMA
    )

    def resume(checkpoint):
        state_paths = str(tmp_path / "positions"), str(tmp_path / checkpoint)
        return resume_group(
            commits_df,
            "g",
            broker,
            destination,
            *state_paths,
            ConsumerConfig(batch_size=1),
        )

    write_broker_messages(broker, 5, 6)
    write_broker_messages(broker, 1, 2, 3)
    write_broker_messages(broker, 50, topic="uncommitted")
    with monkeypatch.context() as patch:
        patch.setattr(DocumentStore, "append", None)
        group = resume("first")
        with pytest.raises(StreamingQueryException):
            group.result()
    assert not group.log.exists()

    assert_same_rows(resume("first").result(), [("t", 0, 2, 4, 0, 7)])
    assert_same_rows(resume("second").result(), [("t", 0, 7, 0, 0, 7)])
    assert stored_offsets(destination) == [2, 3, 5, 6]


@pytest.mark.parametrize("commits_before_crash", [0, 1])
def test_recovers_from_crash_while_persisting_start_offsets(
    frame, broker, destination, tmp_path, monkeypatch, commits_before_crash
):
    commits_df = frame([("g", "t", 0, 2, at(0))], OFFSET_COMMITS_SCHEMA)
    state_paths = str(tmp_path / "positions"), str(tmp_path / "checkpoint")
    write_broker_messages(broker, 1, 2, 3)

    remaining_calls = [Folder.publish_text] * commits_before_crash
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Folder, "publish_text", lambda *args: remaining_calls.pop()(*args)
        )
        resume_group(commits_df, "g", broker, destination, *state_paths)

    resume_group(commits_df, "g", broker, destination, *state_paths).result()
    assert stored_offsets(destination) == [2, 3]


def test_sink_matches_operator_output_for_edge_case_and_duplicate_records(
    spark, awkward_dir, tmp_path
):
    source_df = read_table(spark, awkward_dir, "broker_messages")
    duplicated_df = source_df.union(source_df)
    destination = IngestSink.at(
        spark, str(tmp_path / "store"), str(tmp_path / "rejects")
    )
    destination.write(duplicated_df.limit(0))
    destination.write(duplicated_df)
    stored_df = destination.store.read()
    assert_same_rows(
        stored_df, records_to_documents(duplicated_df).select(stored_df.columns)
    )
