"""Live tables must not depend on batch boundaries, arrival order, restarts or retried batches."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from plugtide.queries import live
from plugtide.schemas import (
    DATASET_TABLES,
    PLUG_READINGS_SCHEMA,
    SENSOR_READINGS_SCHEMA,
)
from plugtide.sources.dataset import read_table, stream_files
from plugtide.sources.filesystem import Folder
from plugtide.sources.tables import VersionedTable
from plugtide.streaming import ingest, plugs, sensors
from tests.support import (
    assert_same_rows,
    at,
    collect_shuffle_metrics,
    make_plug_reading,
    run_sql,
    read_table_rows,
    write_dataset,
    write_rows,
)

JOBS = {
    plugs.avg_load_per_plug: ("plug_readings", live.STREAM_AVG_LOAD_PER_PLUG_SQL),
    plugs.total_work_per_house: ("plug_readings", live.STREAM_TOTAL_WORK_PER_HOUSE_SQL),
    plugs.sliding_house_load: ("plug_readings", live.STREAM_SLIDING_HOUSE_LOAD_SQL),
    plugs.deduplicate_readings: ("plug_readings", live.STREAM_DEDUPLICATE_READINGS_SQL),
    plugs.pair_load_and_work: ("plug_readings", live.STREAM_PAIR_LOAD_AND_WORK_SQL),
    sensors.sensor_windows: ("sensor_readings", live.STREAM_SENSOR_WINDOWS_SQL),
    sensors.latest_values: ("sensor_readings", live.STREAM_LATEST_SENSOR_VALUES_SQL),
    sensors.publisher_sessions: ("sensor_readings", live.STREAM_PUBLISHER_SESSIONS_SQL),
    sensors.range_alerts: ("sensor_readings", live.STREAM_RANGE_ALERTS_SQL),
    ingest.topic_throughput: ("broker_messages", live.STREAM_TOPIC_THROUGHPUT_SQL),
}


def fail_after_each_batch(patch):
    """Let streams write a batch and then fail, before Spark has recorded the batch as done."""
    register = DataStreamWriter.foreachBatch

    def register_doomed(writer, handle):
        def doomed(rows, number):
            handle(rows, number)
            raise OSError("simulated loss of the application")

        return register(writer, doomed)

    patch.setattr(DataStreamWriter, "foreachBatch", register_doomed)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_crash_give_the_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table, statement = JOBS[job]
    rows = read_table_rows(awkward_dir, table)
    schema = DATASET_TABLES[table]
    landing = tmp_path / "in"
    random.Random(1).shuffle(rows)
    presets = (
        [read_table(spark, awkward_dir, "sensor_presets")]
        if job is sensors.range_alerts
        else []
    )

    def run_with(part):
        write_rows(landing / f"{part}.parquet", rows[part::3], schema)
        stream = stream_files(spark, str(landing), schema, files_per_batch=1)
        return job(stream, *presets, str(tmp_path / "job")).result()

    run_with(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        fail_after_each_batch(patch)
        run_with(1)
    expected = run_sql(awkward_dir, statement)
    assert_same_rows(run_with(2).select(expected.column_names), expected)


def test_a_stop_between_pairs_and_history_doubles_no_pair(spark, tmp_path, monkeypatch):
    def run_with(name, *rows):
        write_rows(tmp_path / "in" / name, rows, PLUG_READINGS_SCHEMA)
        stream = stream_files(
            spark, str(tmp_path / "in"), PLUG_READINGS_SCHEMA, files_per_batch=1
        )
        return plugs.pair_load_and_work(stream, str(tmp_path / "job")).result()

    publish = Folder.publish_text

    def publish_once(folder, name, text):
        publish(folder, name, text)
        monkeypatch.setattr(Folder, "publish_text", None)

    midnight = 86_400
    monkeypatch.setattr(Folder, "publish_text", publish_once)
    with pytest.raises(StreamingQueryException):
        run_with(
            "a",
            make_plug_reading(midnight - 30, 5.0),
            make_plug_reading(midnight - 30, 100.0, 0),
        )
    monkeypatch.undo()

    late = [
        make_plug_reading(midnight + 30, 101.0, 0),
        make_plug_reading(midnight + 31, 102.0, 0),
    ]
    assert_same_rows(
        run_with("b", *late).select("load_w", "work_wh"), [(5.0, 100.0), (5.0, 101.0)]
    )


def run_with_late_reading(spark, folder, job, before_last_batch):
    """Feed a job a week of readings of many plugs, and then a single late one."""
    plug_days = [(house, day * 86_400) for house in range(40) for day in range(7)]
    week = [
        make_plug_reading(start + 7200 + 30 * n, 1.0, n % 2, (h, 0, 0))
        for h, start in plug_days
        for n in range(40)
    ]
    for number, rows in enumerate(
        [week, [make_plug_reading(86_400 + 7205, 2.0, measure) for measure in (0, 1)]]
    ):
        write_rows(folder / "in" / f"{number}.parquet", rows, PLUG_READINGS_SCHEMA)
        if number:
            before_last_batch()
        job(
            stream_files(spark, str(folder / "in"), PLUG_READINGS_SCHEMA),
            str(folder / "job"),
        ).result()


@pytest.mark.parametrize("job", [plugs.deduplicate_readings, plugs.pair_load_and_work])
def test_a_small_batch_shuffles_only_related_history(spark, tmp_path, monkeypatch, job):
    session = spark.newSession()
    shuffled = []
    append = VersionedTable.append
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measured(table, rows, batch):
        shuffled.extend(count for _, count in collect_shuffle_metrics(rows))
        return append(table, rows, batch)

    run_with_late_reading(
        session,
        tmp_path,
        job,
        lambda: monkeypatch.setattr(VersionedTable, "append", measured),
    )
    assert 0 < max(shuffled) < 20


@pytest.mark.parametrize("job", [plugs.sliding_house_load, plugs.total_work_per_house])
def test_a_small_batch_rewrites_one_partition(spark, tmp_path, job):
    run_with_late_reading(spark, tmp_path, job, lambda: None)
    versions = [folder.name for folder in tmp_path.glob("job/result/part=*/*")]
    assert versions.count("table_version=2") == 1 < versions.count("table_version=1")


def test_a_reading_with_very_many_copies_gives_all_its_pairs(spark, tmp_path):
    rows = [make_plug_reading(0, 5.0)] * 30_000 + [make_plug_reading(60, 100.0, 0)] * 3
    stream = stream_files(
        spark,
        write_rows(tmp_path / "in.parquet", rows, PLUG_READINGS_SCHEMA),
        PLUG_READINGS_SCHEMA,
    )
    assert (
        plugs.pair_load_and_work(stream, str(tmp_path / "job")).result().count()
        == 90_000
    )


def test_pairing_reads_each_side_once_even_with_a_crowded_minute_and_odd_rows(
    spark, tmp_path, monkeypatch
):
    crowded = [make_plug_reading(n / 20, float(n)) for n in range(1000)] + [
        make_plug_reading(s, 9.0, 0) for s in (10, 70)
    ]
    odd = [
        make_plug_reading(5, value, measure)
        for value in (1.0, None, float("nan"))
        for measure in (0, 1, None)
    ]
    unnamed = [make_plug_reading(5, 1.0, measure, (1, None, 0)) for measure in (0, 1)]
    rows = [*crowded, *odd, *odd, *odd, *unnamed]
    scans = []
    append = VersionedTable.append

    def measured(table, appended, batch):
        if "load_w" in appended.columns:
            scans.append(
                sum(
                    step == "InMemoryTableScan"
                    for step, _ in collect_shuffle_metrics(appended)
                )
            )
        return append(table, appended, batch)

    monkeypatch.setattr(VersionedTable, "append", measured)
    for part in range(2):
        write_rows(
            tmp_path / "in" / f"{part}.parquet", rows[part::2], PLUG_READINGS_SCHEMA
        )
    stream = stream_files(
        spark, str(tmp_path / "in"), PLUG_READINGS_SCHEMA, files_per_batch=1
    )
    pairs = plugs.pair_load_and_work(stream, str(tmp_path / "job")).result()

    data_dir = write_dataset(tmp_path / "whole", {"plug_readings": rows})
    assert_same_rows(pairs, run_sql(data_dir, live.STREAM_PAIR_LOAD_AND_WORK_SQL))
    # New loads and new work. Once there is a history, also its work, and its loads with the new work.
    assert scans == [2, 5]


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    def run_with(*seconds):
        rows = [("d", None, None, None, at(s).isoformat(), "site") for s in seconds]
        write_rows(
            tmp_path / "in" / f"{seconds[0]}.parquet", rows, SENSOR_READINGS_SCHEMA
        )
        stream = stream_files(spark, str(tmp_path / "in"), SENSOR_READINGS_SCHEMA)
        return sensors.publisher_sessions(stream, str(tmp_path / "job")).result()

    assert_same_rows(
        run_with(0, 1200), [("d", at(0), at(0), 1), ("d", at(1200), at(1200), 1)]
    )
    assert_same_rows(run_with(600), [("d", at(0), at(1200), 3)])
