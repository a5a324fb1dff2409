"""Tests for atomic, idempotent table writes and scratch tables in the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plugtide import scratch
from plugtide.sources.filesystem import Folder
from plugtide.sources.tables import BatchId, KeyedTable, VersionedTable, open_table
from tests.support import assert_same_rows, write_rows

SCHEMA = "part string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, partition_by="part")


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("part", "string"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_writer_and_batch(table, frame):
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
    ]:
        table.append(frame([batch_id], SCHEMA), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1), ("b", 0)])
    assert table.writers() == ["a", "b"]


def assert_table_rows(table, expected_rows):
    """Assert that the table API and a plain Parquet read both return exactly the expected rows."""
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(
        table.spark.read.parquet(table.path).select(table.read().columns), expected_rows
    )


def test_replace_accepts_dataframe_derived_from_same_table(table, frame, tmp_path):
    table.append(frame([("a", 1), (None, 2)], SCHEMA))
    table.replace(table.read().withColumn("n", F.col("n") * 10))
    assert_table_rows(table, [("a", 10), (None, 20)])
    assert len(list(tmp_path.glob("table/_superseded/**/*.parquet"))) == 2


def test_replace_partitions_preserves_other_partitions(table, frame):
    table.append(
        frame([("a", 1), ("b", 2), ("c", 3), (None, 4), ("é /*=%", 7)], SCHEMA)
    )
    table.replace_partitions(frame([("a", 5)], SCHEMA), ["a", "b", "é /*=%"])
    table.append(frame([("b", 6)], SCHEMA))
    assert_table_rows(table, [("a", 5), ("b", 6), ("c", 3), (None, 4)])
    assert_same_rows(open_table(table.spark, table.path).read(), table.read())


def test_rejects_directory_with_non_table_data(table, frame):
    write_rows(f"{table.path}/dump.parquet", [("a", 1)], SCHEMA)
    with pytest.raises(ValueError, match="holds other data"):
        table.append(frame([("b", 2)], SCHEMA))
    with pytest.raises(FileNotFoundError):
        open_table(table.spark, table.path)


def test_uncommitted_files_are_never_visible(table, frame, monkeypatch):
    table.append(frame([("a", 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        table.replace(frame([("a", 2)], SCHEMA), BatchId("w"))
    assert_table_rows(table, [("a", 1)])

    table.append(frame([("a", 3)], SCHEMA), BatchId("w"))
    assert_table_rows(table, [("a", 1), ("a", 3)])


@pytest.mark.parametrize("renames", [1, 2, 3, 4])
def test_commit_is_recovered_after_incomplete_renames(
    table, frame, monkeypatch, renames
):
    table.append(frame([("a", 1), ("b", 2)], SCHEMA))
    remaining_moves = [Folder.move] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: remaining_moves.pop()(*args))
        table.replace(frame([("a", 3), ("c", 4)], SCHEMA))
    reopened_table = open_table(table.spark, table.path)
    reopened_table.append(reopened_table.read())
    assert_table_rows(table, [("a", 3), ("c", 4)] * 2)


def test_append_filesystem_cost_is_constant_as_history_grows(table, frame, monkeypatch):
    accessed_entries = []
    original_visible = Folder.visible
    original_has = Folder.has
    monkeypatch.setattr(
        Folder,
        "visible",
        lambda *args: accessed_entries.extend(original_visible(*args))
        or original_visible(*args),
    )
    monkeypatch.setattr(
        Folder,
        "has",
        lambda *args: accessed_entries.append(args) or original_has(*args),
    )
    df, access_counts = frame([("a", 1)], SCHEMA), []
    for batch_index in range(100):
        accessed_entries.clear()
        table.append(df, BatchId("w", batch_index))
        access_counts.append(len(accessed_entries))
    assert len(set(access_counts[1:])) == 1
    assert open_table(table.spark, table.path).append(df, BatchId("w", 99)).isEmpty()


def test_empty_append_creates_no_files(table, frame, tmp_path):
    table.append(frame([("a", 1)], SCHEMA))
    paths_before = set(tmp_path.rglob("*"))
    table.append(frame([], SCHEMA))
    assert set(tmp_path.rglob("*")) == paths_before


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first ä")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first ä"


def test_audit_columns_are_returned_by_append_but_excluded_from_read(table, frame):
    written_df = table.append(frame([("a", 1, "why")], f"{SCHEMA}, note string"))
    assert_same_rows(written_df, [("a", 1, "why")])
    assert_same_rows(table.read(), [("a", 1)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, frame):
    schema = "name string, n bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["name"], part=F.left("name", F.lit(1))
    )
    table.upsert(frame([("a1", 1), ("a2", 2), ("b1", 3), ("c1", 4)], schema))
    unaffected_files = table.read(lambda partition: partition == "b").inputFiles()
    affected_partitions = table.upsert(
        frame([("a2", 5), ("a3", 6)], schema), removed=frame([("c1", 4)], schema)
    )
    assert affected_partitions == {"a", "c"}
    assert_table_rows(table, [("a1", 1), ("a2", 5), ("a3", 6), ("b1", 3)])
    assert set(unaffected_files) < set(table.read().inputFiles())


def make_fake_session(checkpoint_dir):
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_has_no_local_fallback():
    assert (
        scratch.get_checkpoint_dir(make_fake_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session(None))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch.Scratch(spark) as scratch_tables:
        first_file = scratch_tables.materialize(spark.range(5)).inputFiles()[0]
        assert Folder(spark, first_file).has()
    assert not Folder(spark, first_file).has()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5))
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 5
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
