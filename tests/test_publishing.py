"""Tests for replaying plug files and publishing sensor readings."""

import itertools
import json
import re
import statistics

import pytest

from plugtide.errors import DataError
from plugtide.operators import sensor_specs
from plugtide.operators.load_curves import hourly_house_load
from plugtide.operators.messages import (
    PublisherConfig,
    RoutingConfig,
    decode_plug_messages,
    route_sensor_readings,
)
from plugtide.operators.plug_lines import PLUG_FILE_FIELDS, compute_replay_bounds
from plugtide.operators.shards import DEFAULT_SHARDS
from plugtide.plans import end_to_end, publishing
from plugtide.plans.readings import write_reading_tables
from plugtide.queries import live, loads
from plugtide.queries import publishing as queries
from plugtide.schemas import (
    PLUG_LINES_SCHEMA,
    PUBLISHER_CONFIGS_SCHEMA,
    SENSOR_READINGS_SCHEMA,
)
from plugtide.sources.broker import FolderBroker
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.store import read_shards
from plugtide.sources.text_files import read_plug_lines
from plugtide.streaming.replay import replay_stream
from tests import awkward_data
from tests.brute_force import group_by_key, is_finite, plug_line
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_plug_reading,
    collect_rows,
    run_sql,
    read_table_rows,
    write_dataset,
)

GOOD = "1,1000,10.0,1,2,3,4"
BAD = "1,1000,ten,1,2,3,4"


def parse_valid_readings(lines):
    return [reading for reading in map(plug_line, lines) if isinstance(reading, tuple)]


def load_recorded_readings(data_dir):
    return parse_valid_readings(
        text for _, _, text in read_table_rows(data_dir, "plug_lines")
    )


def message_key(reading):
    return "-".join(map(str, reading[:3:-1]))


def expected_extents(lines, limit):
    for name, file_lines in group_by_key(
        (name, (n, text)) for name, n, text in lines
    ).items():
        valid_prefix = list(
            itertools.takewhile(
                lambda line: parse_valid_readings(line[1:]), sorted(file_lines)
            )
        )
        sent = valid_prefix[:limit] if limit > 0 else valid_prefix
        default_reason = "end" if len(valid_prefix) == len(file_lines) else "bad_line"
        stop_reason = "limit" if sent and len(sent) == limit else default_reason
        yield name, len(sent), sent[-1][0] if sent else None, stop_reason, len(
            file_lines
        ) - len(sent)


def expected_houses(readings):
    for house, rows in group_by_key(
        (reading[6], reading) for reading in readings
    ).items():
        plug_loads, plug_work = (
            group_by_key((r[4:], r[2]) for r in rows if r[3] == p).values()
            for p in (1, 0)
        )
        total_load = sum(map(statistics.fmean, plug_loads)) if plug_loads else None
        total_work = (
            sum(max(values) - min(values) for values in plug_work)
            if plug_work
            else None
        )
        yield house, len(rows), len(plug_loads), total_load, total_work


def write_csv(path, lines, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def test_invalid_lines_are_quarantined_with_reason(spark, data_dir):
    parsed_lines = [
        (name, n, plug_line(text), text)
        for name, n, text in read_table_rows(data_dir, "plug_lines")
    ]
    expected = [line for line in parsed_lines if isinstance(line[2], str)]
    assert_same_rows(queries.quarantine_plug_lines(spark, data_dir), expected)


def test_each_valid_line_becomes_one_keyed_message(spark, data_dir):
    actual = []
    for *columns, payload in collect_rows(queries.replay_plug_files(spark, data_dir)):
        fields = json.loads(payload)
        assert list(fields) == [*PLUG_FILE_FIELDS, "device_id", "source"]
        actual.append((*columns, *fields.values()))
    expected = [
        ("sensors", message_key(r), *r[:4], *r, "gateway-1", "replay")
        for r in load_recorded_readings(data_dir)
    ]
    assert_same_rows(actual, expected)


def test_streaming_replay_matches_source_readings(spark, data_dir):
    values_by_key = group_by_key(
        (message_key(reading), reading[2])
        for reading in load_recorded_readings(data_dir)
    )
    expected = [
        (key, len(values), min(values), max(values))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(queries.replay_plug_files_stream(spark, data_dir), expected)


def test_strict_replay_reports_progress_per_file(spark, data_dir):
    expected = expected_extents(read_table_rows(data_dir, "plug_lines"), 1000)
    assert_same_rows(queries.strict_replay_with_limit(spark, data_dir), expected)


@pytest.mark.parametrize("limit", [-1, 0, 1, 3, 4, 5])
def test_replay_bounds_handle_any_stop_position_within_block(frame, limit):
    files = itertools.product([GOOD, BAD], repeat=5)
    line_numbers = [1, 2, 3, 4, 11]
    lines = [
        (f"f{i}", n, text)
        for i, file_lines in enumerate(files)
        for n, text in zip(line_numbers, file_lines)
    ]
    bounds = compute_replay_bounds(frame(lines, PLUG_LINES_SCHEMA), limit, block_size=2)
    assert_same_rows(bounds, expected_extents(lines, limit))


def test_strict_replay_stops_at_limit_or_first_invalid_line(spark, tmp_path):
    lines = [f"{n},0,1,1,0,0,0" for n in range(5)]
    files = [
        write_csv(tmp_path / "a.csv", lines),
        write_csv(tmp_path / "b.csv", [GOOD, BAD, GOOD]),
    ]
    broker = FolderBroker(str(tmp_path / "messages"))
    publishing.replay_until_stop(spark, files, broker, limit=3)
    published = decode_plug_messages(broker.records(spark)).select("id_text", "msg_key")
    assert_same_rows(
        published, [("0", "0-0-0"), ("1", "0-0-0"), ("2", "0-0-0"), ("1", "4-3-2")]
    )


def test_end_to_end_house_energy_matches_source_readings(spark, data_dir):
    actual = queries.plug_files_to_house_energy(spark, data_dir)
    assert_same_rows(actual, expected_houses(load_recorded_readings(data_dir)))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    file_lines = [f"line {n}" if n % 7 else "" for n in range(1, 2001)]
    line_endings = {"a b+c%.csv": "\n", "windows.csv": "\r\n"}
    for name, line_ending in line_endings.items():
        write_csv(tmp_path / name, file_lines, line_ending)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    df = read_plug_lines(small_split_session, str(tmp_path))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10
    expected = [
        (f"file:{tmp_path / name}", *line)
        for name in line_endings
        for line in enumerate(file_lines, 1)
    ]
    assert_same_rows(df, expected)


def test_invalid_line_fails_replay_unless_quarantine_is_configured(spark, tmp_path):
    csv_path = write_csv(tmp_path / "day.csv", [GOOD, BAD, "", GOOD])
    broker = FolderBroker(str(tmp_path / "messages"))
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(DataError, match="day.csv, line 2: bad_value"):
        publishing.replay_files(spark, csv_path, broker)
    assert not (tmp_path / "messages").exists()

    publishing.replay_files(
        spark, csv_path, broker, PublisherConfig("plugs", "box", "lab"), quarantine_dir
    )
    messages = decode_plug_messages(broker.records(spark)).collect()
    assert [(m.topic, m.msg_key) for m in messages] == [("plugs", "4-3-2")] * 2
    assert json.loads(messages[0].payload).items() >= {
        ("device_id", "box"),
        ("source", "lab"),
    }
    expected = [
        (f"file:{csv_path}", 2, "bad_value", BAD),
        (f"file:{csv_path}", 3, "blank", ""),
    ]
    assert_same_rows(spark.read.parquet(quarantine_dir), expected)


def test_restarted_stream_processes_only_new_files(spark, tmp_path, frame):
    landing_dir = tmp_path / "landing"
    broker = FolderBroker(str(tmp_path / "messages"))
    quarantine_dir = str(tmp_path / "quarantine")
    checkpoint_dir = str(tmp_path / "checkpoint")
    for new_files, total_files in [(["a.csv", "b.csv"], 2), ([], 2), (["c.csv"], 3)]:
        for name in new_files:
            write_csv(landing_dir / name, [GOOD, BAD, GOOD])
        replay_stream(
            spark,
            str(landing_dir),
            broker,
            quarantine_dir,
            checkpoint_dir,
            files_per_batch=1,
        ).wait()
        assert broker.records(spark).count() == 2 * total_files
        assert spark.read.parquet(quarantine_dir).count() == total_files
    with pytest.raises(ValueError, match="belongs to a stream"):
        broker.publish(
            frame([("t", b"k", b"v")], "topic string, key binary, value binary")
        )


def test_end_to_end_rerun_is_idempotent(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    assert_same_rows(
        end_to_end.plug_files_to_energy(spark, str(landing_dir), job_dir),
        [(0, 0, None, None)],
    )

    write_csv(landing_dir / "a.csv", awkward_data.PLUG_LINES)
    end_to_end.plug_files_to_energy(spark, str(landing_dir), job_dir)

    write_csv(landing_dir / "b.csv", [GOOD, GOOD])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(end_to_end, "ingest_stream", None)
        end_to_end.plug_files_to_energy(spark, str(landing_dir), job_dir)
    end_to_end.plug_files_to_energy(spark, str(landing_dir), job_dir)

    readings = parse_valid_readings([*awkward_data.PLUG_LINES, GOOD, GOOD])
    assert_same_rows(
        end_to_end.house_overview(spark, job_dir), expected_houses(readings)
    )


def test_hourly_load_after_ingest_matches_source_readings(spark, sample_dir, tmp_path):
    end_to_end.plug_files_to_energy(
        spark, table_path(sample_dir, "plug_lines"), f"{tmp_path}/job"
    )
    write_reading_tables(spark, f"{tmp_path}/job/store", f"{tmp_path}/ingested")

    timestamped = [
        reading
        for reading in load_recorded_readings(sample_dir)
        if reading[1].isdigit()
    ]
    rows = [
        make_plug_reading(int(r[1]) - START_TIME.timestamp(), r[2], r[3], r[:3:-1])
        for r in timestamped
    ]
    expected = run_sql(
        write_dataset(tmp_path / "direct", {"plug_readings": rows}),
        loads.HOURLY_HOUSE_LOAD_SQL,
    )
    assert expected.num_rows > 0
    assert_same_rows(loads.hourly_house_load(spark, f"{tmp_path}/ingested"), expected)
    assert_same_rows(
        hourly_house_load(read_shards(spark, f"{tmp_path}/job/store", DEFAULT_SHARDS)),
        expected,
    )


def test_sensor_windows_after_ingest_match_source_readings(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        end_to_end.sensor_readings_to_levels(
            spark, table_path(awkward_dir, "sensor_readings"), f"{tmp_path}/job"
        )
    write_reading_tables(spark, f"{tmp_path}/job/store", f"{tmp_path}/ingested")
    expected = run_sql(awkward_dir, live.STREAM_SENSOR_WINDOWS_SQL)
    assert_same_rows(
        live.stream_sensor_windows(spark, f"{tmp_path}/ingested"), expected
    )


def test_device_config_overrides_job_defaults(frame):
    readings = frame(
        [(device, "temp", 1.0, None, None, "site") for device in "abc"],
        SENSOR_READINGS_SCHEMA,
    )
    config_rows = [
        ("a", None, "shared", None, None, None),
        ("b", None, None, "sensor", None, None),
    ]
    configs = frame(config_rows, PUBLISHER_CONFIGS_SCHEMA)
    routed = route_sensor_readings(
        readings, configs, RoutingConfig("all", "per-sensor", "device")
    )
    assert_same_rows(
        routed.select("topic", "msg_key"),
        [("all", "a"), ("temp", "temp"), ("temp", "c")],
    )


def test_rates_are_parsed_leniently_and_burst_overflow_yields_null(frame):
    entries = [
        {"name": "a", "hz": "2.5", "burst": 3e9},
        {"name": "b", "hz": False, "burst": "2.9"},
    ]
    entries.append({"name": "c", "hz": " 2"})
    configs = frame(
        [("d", None, None, None, None, json.dumps({"sensors": entries}))],
        PUBLISHER_CONFIGS_SCHEMA,
    )
    expected = [("d", "a", 2.5, 3e9), ("d", "b", 0.0, 2.0), ("d", "c", 1.0, 1.0)]
    assert_same_rows(sensor_specs.requested_rates(configs), expected)
    assert_same_rows(
        sensor_specs.parse_profile_entries(configs).select("burst"),
        [(None,), (1,), (1,)],
    )


def test_sensor_readings_are_routed_by_device_config(spark, data_dir, tmp_path):
    config_by_device = {
        row[0]: row[2:4] for row in read_table_rows(data_dir, "publisher_configs")
    }
    expected = []
    for device, sensor, value, units, ts, source in read_table_rows(
        data_dir, "sensor_readings"
    ):
        mode, strategy = config_by_device.get(device, (None, None))
        strategy = strategy if strategy in ("device", "random") else "sensor"
        key = {"device": device, "sensor": sensor, "random": "any"}[strategy]
        value = value if is_finite(value) else None
        route = (sensor if mode == "per-sensor" else "sensors", strategy, key)
        if sensor is not None:
            expected.append(
                (
                    *route,
                    device,
                    sensor,
                    ts,
                    value,
                    sensor,
                    value,
                    units,
                    ts,
                    device,
                    source,
                )
            )

    routed = collect_rows(queries.publish_sensor_readings(spark, data_dir))
    actual = []
    for topic, strategy, key, *columns, payload in routed:
        key = re.sub(r"\A[0-9a-f]{8}\Z", "any", key) if strategy == "random" else key
        actual.append((topic, strategy, key, *columns, *json.loads(payload).values()))
    assert_same_rows(actual, expected)
    assert len({row[2][0] for row in routed if row[1] == "random"}) == 16

    broker = FolderBroker(str(tmp_path))
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sensor_readings", "publisher_configs")
    )
    publishing.publish_sensor_readings(*tables, broker)
    published = broker.records(spark).select("topic", "msg_key", "msg_value")
    assert_same_rows(
        published, [(row[0], row[2].encode(), row[-1].encode()) for row in routed]
    )
