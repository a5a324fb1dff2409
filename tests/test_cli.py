"""Test the command-line interface end to end."""

import json
import shlex

import pytest

from plugtide import cli
from plugtide.sources.store import read_documents
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Provide a CLI runner that expands the ``DATA`` and ``TMP`` directory placeholders and returns stdout."""

    def run_command(line, status=0):
        line = line.replace("DATA", awkward_dir).replace("TMP", str(tmp_path))
        assert cli.main(shlex.split(line)) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def recordings(tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [
        "1,0,10,1,0,0,7",
        "2,0,30,1,0,0,7",
        "3,0,5,0,0,0,7",
        "4,0,9,0,0,0,7",
        "oops",
    ]
    (tmp_path / "csv" / "day.csv").write_text("\n".join(lines))


@pytest.mark.usefixtures("recordings")
def test_chained_commands_build_energy_tables_from_csv(spark, run, tmp_path, caplog):
    run("replay TMP/csv --broker TMP/topics", status=1)
    assert "line 5: field_count" in caplog.text
    run(
        "replay TMP/csv --broker TMP/topics --quarantine TMP/bad --source lab --compression gzip"
    )
    run(
        "ingest --broker TMP/topics --topics sensors --start earliest --checkpoint TMP/checkpoint "
        "--store TMP/store --rejects TMP/rejects --shard-count 1"
    )
    assert run("latest TMP/store -n 3 --shards readings").count("7-0-0") == 3
    assert '"source":"lab"' in run(
        "latest TMP/store -n 1 --shards readings --source lab"
    )

    run("reshard TMP/store TMP/store")
    run("copy-shards TMP/store TMP/copy")
    assert "readings_shard5" in run("shard-counts TMP/copy")
    assert "20.0" in run(
        "energy TMP/copy TMP/results --write-mode overwrite --reduce-tasks 8"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/results/total_work_per_house"), [(7, 4.0)]
    )

    run("table TMP/copy --compact")
    run("copy-shards TMP/store TMP/copy --pattern 'typo*'")
    assert "|plug|4" in run("reading-tables TMP/copy TMP/dataset")
    assert "20.0" in run("query hourly_house_load TMP/dataset")


@pytest.mark.usefixtures("recordings")
@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("files-to-energy TMP/csv TMP/job", "20.0"),
        ("replay-strict TMP/csv --broker TMP/topics --limit 2", "limit"),
        (
            "refresh-energy DATA/plug_readings.parquet TMP/table --before 2025-03-04",
            "2025-03-03",
        ),
        ("report DATA/result_files.parquet TMP/report", "M10_R2_E5"),
        ("upsert-replica DATA/stored_documents.parquet TMP/replica", "inserted"),
        (
            "export DATA/stored_documents.parquet TMP/dump --set-aside TMP/aside",
            "readings_shard1",
        ),
        (
            "sensors-to-levels DATA/sensor_readings.parquet TMP/job --topic everything",
            "everything",
        ),
        ("deduplicate DATA/stored_documents.parquet TMP/clean", "copies"),
        (
            "backfill DATA/broker_messages.parquet --store TMP/s --rejects TMP/r",
            "already_stored",
        ),
        ("live topic-throughput DATA/broker_messages.parquet TMP/job", "plug-sensors"),
        (
            "alerts DATA/sensor_readings.parquet DATA/sensor_presets.parquet TMP/job",
            "d3",
        ),
        ("query shard_counts DATA --output TMP/out", "readings_shard4"),
        (
            "resume-group ingest --commits DATA/offset_commits.parquet --positions TMP/p "
            "--broker DATA/broker_messages.parquet --checkpoint TMP/c --store TMP/s --rejects TMP/r",
            "deleted",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_prints_result(run, line, printed):
    assert printed in run(line)


@pytest.mark.usefixtures("recordings")
def test_publishers_write_messages_to_broker(spark, run, awkward_dir, tmp_path):
    run(
        "replay-stream TMP/csv --broker TMP/plugs --quarantine TMP/bad --checkpoint TMP/c"
    )
    assert spark.read.parquet(f"{tmp_path}/plugs").count() == 4
    run(
        "publish-sensors DATA/sensor_readings.parquet DATA/publisher_configs.parquet --broker TMP/s"
    )
    readings_with_type = [
        row for row in read_table_rows(awkward_dir, "sensor_readings") if row[1]
    ]
    assert spark.read.parquet(f"{tmp_path}/s").count() == len(readings_with_type)
    run(
        "publish-sensors DATA/sensor_readings.parquet --broker TMP/t --topic-mode per-sensor --key-strategy device"
    )
    published_df = spark.read.parquet(f"{tmp_path}/t").selectExpr(
        "string(key)", "topic"
    )
    assert_same_rows(published_df, [row[:2] for row in readings_with_type])


def test_request_ingestion_and_relay_write_to_same_store(spark, run, tmp_path):
    def count_documents():
        return read_documents(spark, f"{tmp_path}/store").count()

    ingest_command = "ingest-requests DATA/ingest_requests.parquet --store TMP/store --quarantine TMP/q --load-id monday"
    run(ingest_command)
    initial_count = count_documents()
    run(ingest_command)
    assert count_documents() == initial_count > 0
    run(
        "relay DATA/broker_messages.parquet --broker TMP/topics --checkpoint TMP/c "
        "--store TMP/store --rejects TMP/rejects"
    )
    assert count_documents() > initial_count


def test_profiles_resolve_presets_and_validate_in_strict_mode(run, tmp_path, caplog):
    profile = {"sensors": [{"name": "temp", "lo": 0}, {"name": "soil", "lo": 0}]}
    (tmp_path / "greenhouse.json").write_text(json.dumps(profile, indent=2))
    output = run("profiles TMP DATA/sensor_presets.parquet").replace(" ", "")
    assert "|greenhouse|0|temp|1.0|1|0.0|40.0|C|preset|" in output
    run("profiles TMP DATA/sensor_presets.parquet --strict", status=1)
    assert "'soil' of device 'greenhouse'" in caplog.text
