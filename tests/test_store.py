"""Tests for document store inspection and maintenance."""

import gzip
import json
from collections import Counter

import pytest

from plugtide.errors import DataError
from plugtide.operators import inspection, promotion, shards
from plugtide.plans import maintenance
from plugtide.plans.readings import write_reading_tables
from plugtide.queries import store as queries
from plugtide.schemas import DOCUMENTS_SCHEMA, PLUG
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.dump import JsonDump
from plugtide.sources.filesystem import Folder
from plugtide.sources.store import DocumentStore, read_documents
from tests.brute_force import (
    parse_timestamp,
    integer_in,
    coerce_number,
    only,
    parse_strict_json,
    null_on_overflow,
)
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    read_table_rows,
    write_rows,
)


def load_document_bodies(data_dir):
    rows = read_table_rows(data_dir, "stored_documents")
    return [
        (doc_id, shard, only({dict}, parse_strict_json(doc)) or {})
        for doc_id, shard, doc in rows
    ]


@pytest.fixture
def dump(awkward_dir):
    return table_path(awkward_dir, "stored_documents")


@pytest.fixture(params=["bare", "promoted"])
def replica(spark, awkward_dir, tmp_path, request):
    store = DocumentStore(
        spark, str(tmp_path / "replica"), promoted=request.param == "promoted"
    )
    store.append(read_table(spark, awkward_dir, "replica_documents"))
    return store


def extract_plug_fields(body):
    *ids, measure, value = (
        coerce_number(body.get(k)) for k in (*PLUG, "property", "value")
    )
    ids = [
        None if number is None else null_on_overflow(int(number), 64) for number in ids
    ]
    is_integer = measure is not None and measure == int(measure)
    return (
        *ids,
        null_on_overflow(int(measure), 32) if is_integer else None,
        None if value is None else float(value),
    )


def test_plug_fields_are_cast_from_numbers_strings_and_booleans(spark, data_dir):
    expected = [
        (*key, *extract_plug_fields(body))
        for *key, body in load_document_bodies(data_dir)
        if body.keys() & {*PLUG, "property"}
    ]
    assert_same_rows(queries.type_plug_documents(spark, data_dir), expected)


def typed_reading(body):
    def parse_int_field(field):
        text = str(only({int, str}, body.get(field)))
        return None if " " in text else integer_in(text)

    attrs = [
        only({str}, body.get(field))
        for field in ("sensorType", "units", "device_id", "source")
    ]
    ts = parse_timestamp(only({str}, body.get("ts")))
    epoch_seconds = parse_int_field("timestamp")
    if None in extract_plug_fields(body)[:4]:
        return (
            "other" if None in (attrs[0], *attrs[2:]) else "sensor",
            None,
            ts,
            None,
            *extract_plug_fields(body),
            *attrs,
        )
    has_valid_timestamp = (
        epoch_seconds is not None and -62135596800 <= epoch_seconds <= 253402300799
    )
    measured_at = at(epoch_seconds - at(0).timestamp()) if has_valid_timestamp else None
    return (
        "plug",
        parse_int_field("id"),
        measured_at,
        ts,
        *extract_plug_fields(body),
        *attrs,
    )


def test_documents_are_parsed_into_timestamped_readings(spark, data_dir):
    expected = [
        (*key, *typed_reading(body)) for *key, body in load_document_bodies(data_dir)
    ]
    assert_same_rows(queries.store_to_reading_tables(spark, data_dir), expected)


def test_reading_tables_null_invalid_integers_and_timestamps_without_dropping_documents(
    spark, tmp_path
):
    plug_fields = dict.fromkeys([*PLUG, "property"], 1)
    raw_values = [
        7,
        "+7",
        "-7",
        " 7",
        7.0,
        "7e0",
        True,
        2**63,
        "253402300799",
        "253402300800",
        None,
    ]
    bodies = [
        plug_fields | {"id": value, "timestamp": value, "ts": "0000-06-01T00:00:00Z"}
        for value in raw_values
    ]
    rows = [(str(n), "s", json.dumps(body)) for n, body in enumerate(bodies)]
    dump = write_rows(
        tmp_path / "dump.parquet", [*rows, ("x", "s", "not JSON")], DOCUMENTS_SCHEMA
    )
    for _ in range(2):
        actual = write_reading_tables(spark, dump, f"{tmp_path}/out")
    assert_same_rows(
        actual.drop("doc_id", "shard"), list(map(typed_reading, [*bodies, {}]))
    )
    assert read_table(spark, f"{tmp_path}/out", "plug_readings").count() == len(bodies)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/other_documents.parquet"),
        [("x", "s", "not JSON")],
    )


def test_exported_documents_are_flat(spark, data_dir):
    expected = []
    for doc_id, shard, doc in read_table_rows(data_dir, "stored_documents"):
        if (body := only({dict}, parse_strict_json(doc))) is not None:
            attrs = [only({str}, body.get(field)) for field in ("sensorType", "source")]
            expected.append(
                (
                    doc_id,
                    shard,
                    *attrs,
                    json.dumps(body | {"_id": doc_id}, sort_keys=True),
                )
            )
    actual = collect_rows(queries.export_store_to_database(spark, data_dir))
    assert_same_rows(
        [(*row, json.dumps(json.loads(doc), sort_keys=True)) for *row, doc in actual],
        expected,
    )


def test_export_overwrites_exported_collections_and_quarantines_invalid_documents(
    spark, tmp_path, monkeypatch
):
    def export(*rows):
        source_path = write_rows(tmp_path / "source.parquet", rows, DOCUMENTS_SCHEMA)
        maintenance.export_store(
            spark, source_path, f"{tmp_path}/dump", f"{tmp_path}/aside"
        )

    def read_exported_lines():
        for file in tmp_path.glob("dump/collection=*/*.gz"):
            collection = file.parent.name.removeprefix("collection=")
            yield from (
                (collection, line)
                for line in gzip.decompress(file.read_bytes()).splitlines()
            )

    export(("1", "a", "{}"), ("2", "b", "{}"), ("3", "c", " { } "))
    second_batch = [
        ("4", "a", '{"_id": 1, "n": 1.0}'),
        ("5", "a", '{\n"a.b": null}'),
        ("6", "b", "[]"),
    ]
    export(*second_batch)
    expected = [
        ("a", b'{"n":1.0,"_id":"4"}'),
        ("a", b'{ "a.b": null,"_id":"5"}'),
        ("c", b'{ "_id":"3"}'),
    ]
    assert_same_rows(read_exported_lines(), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/aside"), second_batch[2:])

    write = JsonDump.replace_partitions
    monkeypatch.setattr(
        JsonDump,
        "replace_partitions",
        lambda target, df, *args: write(target, df.limit(1), *args),
    )
    with pytest.raises(DataError, match="a is short"):
        export(*second_batch)
    assert_same_rows(read_exported_lines(), expected)


def test_previews_contain_preview_fields_in_order(spark, data_dir):
    fields_by_id = {
        doc_id: {name: body[name] for name in inspection.PREVIEW_FIELDS if name in body}
        for doc_id, _, body in load_document_bodies(data_dir)
    }
    documents = read_table(spark, data_dir, "stored_documents")
    full_previews = {
        doc_id: text
        for doc_id, _, text in collect_rows(inspection.build_previews(documents, 10**8))
    }
    for doc_id, fields in fields_by_id.items():
        assert list(json.loads(full_previews[doc_id]).items()) == list(fields.items())
    expected = [
        (doc_id, ",".join(fields), full_previews[doc_id][:240])
        for doc_id, fields in fields_by_id.items()
    ]
    assert_same_rows(queries.preview_documents(spark, data_dir), expected)


def test_field_type_is_inferred_from_last_duplicate_key(frame):
    documents = frame(
        [("1", "s", '{"a": 1, "a": "x"}'), ("2", "s", "{}")], DOCUMENTS_SCHEMA
    )
    assert_same_rows(
        inspection.profile_fields(documents), [("a", "string", 1, 0.5, "1")]
    )


@pytest.mark.parametrize(("n", "returned"), [(-3, 1), (0, 1), (5, 5), (500, 100)])
def test_latest_orders_by_arrival_and_clamps_limit(frame, n, returned):
    rows = [
        (f"{i:03}", "s", json.dumps({"ts": f"{999 - i}", "value": i}))
        for i in range(1, 121)
    ]
    actual = inspection.latest(frame(rows, DOCUMENTS_SCHEMA), n).select("rank", "value")
    assert collect_rows(actual) == [
        (rank, 121.0 - rank) for rank in range(1, returned + 1)
    ]


def test_latest_excludes_documents_written_between_reads(frame, monkeypatch):
    documents = frame([(doc_id, "s", "{}") for doc_id in "123"], DOCUMENTS_SCHEMA)
    monkeypatch.setattr(type(documents), "take", lambda *_: [("2",), ("1",)])
    assert collect_rows(inspection.latest(documents, 2).select("rank", "doc_id")) == [
        (1, "2"),
        (2, "1"),
    ]


def test_shard_names():
    assert shards.shard_names() == tuple(f"readings_shard{n}" for n in range(1, 6))
    assert shards.shard_names(" a,,b ", count=9) == ("a", "b")
    assert shards.shard_names(" , ", count=2, prefix="p") == ("p1", "p2")
    assert shards.shard_names(count=1) == shards.shard_names(count=-4) == ("readings",)


def test_resharding_is_lossless_balanced_and_depends_only_on_doc_id(
    spark, data_dir, frame
):
    resharded = collect_rows(queries.reshard_documents(spark, data_dir))
    original_rows = [
        (doc_id, old_shard, doc) for doc_id, old_shard, _, doc in resharded
    ]
    assert_same_rows(original_rows, read_table_rows(data_dir, "stored_documents"))
    shard_sizes = Counter(row[2] for row in resharded)
    shard_names = shards.shard_names(count=8)
    assert set(shard_sizes) == set(shard_names)
    assert all(
        abs(size - len(resharded) / 8) <= 2 * len(resharded) ** 0.5
        for size in shard_sizes.values()
    )

    same_id_documents = frame(
        [(row[0], "elsewhere", "{}") for row in resharded[::-7]], DOCUMENTS_SCHEMA
    )
    reassigned = shards.assign_shard(same_id_documents, shard_names).select(
        "doc_id", "shard"
    )
    assert_same_rows(reassigned, [(row[0], row[2]) for row in resharded[::-7]])


def test_copy_shards_is_idempotent(spark, awkward_dir, dump, replica):
    for _ in range(2):
        maintenance.copy_shards(spark, dump, replica.path)
    expected = run_sql(awkward_dir, queries.COPY_SHARDS_SQL)
    assert_same_rows(replica.read().select("shard", "doc_id", "doc"), expected)


def test_incomplete_copy_fails_validation_and_leaves_target_unchanged(
    spark, dump, replica, monkeypatch
):
    write = DocumentStore.replace_partitions
    original_rows = collect_rows(replica.read())

    def write_with_missing_shard(store, df, *args):
        return write(store, df.filter("shard != 'readings_shard2'"), *args)

    monkeypatch.setattr(DocumentStore, "replace_partitions", write_with_missing_shard)
    with pytest.raises(DataError, match="readings_shard2 is missing"):
        maintenance.copy_shards(spark, dump, replica.path)
    assert_same_rows(replica.read(), original_rows)


def test_copy_with_unmatched_pattern_drops_only_listed_shards(spark, dump, replica):
    original_rows = collect_rows(replica.read())
    assert_same_rows(
        maintenance.copy_shards(spark, dump, replica.path, "typo*"), original_rows
    )
    actual = maintenance.copy_shards(
        spark, dump, replica.path, "typo*", drop=["readings_shard1"]
    )
    assert_same_rows(
        actual, [row for row in original_rows if row[1] != "readings_shard1"]
    )


@pytest.mark.parametrize("job", [maintenance.copy_shards, maintenance.upsert_replica])
def test_interrupted_job_preserves_existing_documents(
    spark, awkward_dir, dump, replica, monkeypatch, job
):
    monkeypatch.setattr(Folder, "publish_text", None)
    with pytest.raises(TypeError):
        job(spark, dump, replica.path)
    actual = replica.read().select("doc_id", "shard", "doc")
    assert_same_rows(actual, read_table_rows(awkward_dir, "replica_documents"))


def test_uncommitted_initial_copy_is_not_read_as_dump(
    spark, dump, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "publish_text", None)
    with pytest.raises(TypeError):
        maintenance.copy_shards(spark, dump, str(tmp_path))
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_upsert_is_idempotent(spark, dump, replica):
    first_result = collect_rows(
        maintenance.upsert_replica(spark, dump, replica.path).drop("action")
    )
    files = set(replica.read().inputFiles())
    second_result = maintenance.upsert_replica(spark, dump, replica.path)
    assert {action for (action,) in second_result.select("action").collect()} == {
        "kept",
        "unchanged",
    }
    assert_same_rows(replica.read(), first_result)
    assert set(replica.read().inputFiles()) == files


def test_upsert_rewrites_only_shards_with_stale_documents(spark, frame, tmp_path):
    source = [("1", "a", "{}"), ("2", "a", "{}"), ("3", "b", '{"new": 1}')]
    store = DocumentStore(spark, f"{tmp_path}/replica", promoted=False)
    store.append(
        frame([("1", "a", "{}"), ("3", "b", "{}"), ("4", "b", "{}")], DOCUMENTS_SCHEMA)
    )
    shard_a_files = set(store.read(lambda shard: shard == "a").inputFiles())
    maintenance.upsert_replica(
        spark,
        write_rows(tmp_path / "dump.parquet", source, DOCUMENTS_SCHEMA),
        store.path,
        "*",
    )
    assert_same_rows(store.read(), [*source, ("4", "b", "{}")])
    assert shard_a_files < set(store.read().inputFiles())


def test_promoted_store_results_match_raw_json(spark, awkward_dir, dump, tmp_path):
    raw_documents = read_documents(spark, dump)
    store = DocumentStore(spark, str(tmp_path))
    store.append(raw_documents)
    for transform in (promotion.plug_readings_of, promotion.stored_coordinates):
        assert_same_rows(transform(store.read()), transform(raw_documents))

    deduplicated = maintenance.deduplicate(spark, store.path, store.path)
    expected = run_sql(awkward_dir, queries.DEDUPLICATE_STORE_SQL)
    assert_same_rows(deduplicated.select(expected.column_names), expected)
    assert (
        maintenance.deduplicate(spark, store.path, store.path)
        .filter("copies > 1")
        .isEmpty()
    )
    assert store.read().count() == expected.num_rows
