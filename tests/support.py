"""Test helpers for writing small tables, reading them without Spark, and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plugtide.schemas import DATASET_TABLES

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_plug_reading(
    seconds, value, measure=1, plug=(1, 0, 0), shard="readings_shard1", reading_id=1
):
    """Build a ``plug_readings`` row whose ingestion time equals its event time."""
    house_id, household_id, plug_id = plug
    event_time = at(seconds)
    return (
        reading_id,
        event_time,
        value,
        measure,
        plug_id,
        household_id,
        house_id,
        "site",
        shard,
        event_time,
    )


def write_rows(path, rows, schema: str) -> str:
    fields = [column.split() for column in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_dataset(data_dir, tables: dict) -> str:
    for name, schema in DATASET_TABLES.items():
        write_rows(Path(data_dir) / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_table_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in DATASET_TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[str, int]]:
    """Run the query and return ``(node name, shuffle records written)`` for each executed plan node."""

    def walk(node):
        name = node.nodeName()
        records_written = node.metrics().get("shuffleRecordsWritten")
        yield name, records_written.get().value() if records_written.isDefined() else 0
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from walk(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def _order(row: tuple):
    """Return a sort key with non-float values first, so rounding error cannot reorder rows with different keys."""

    def format_value(value) -> str:
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    exact_values = [
        "" if isinstance(value, float) else format_value(value) for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_json(actual, expected) -> None:
    """Assert that JSON values and types match, treating ``1``, ``1.0`` and ``true`` as distinct."""
    actual, expected = (
        json.dumps(v, sort_keys=True, default=repr) for v in (actual, expected)
    )
    assert actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
