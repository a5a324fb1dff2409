"""Test the built-in queries against their reference SQL and on an empty dataset."""

import sys

import pytest

from plugtide.errors import DataError
from plugtide.queries import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "check_readings_against_specs",
        "consumer_group_lag",
        "detect_abnormal_plug_days",
        "learn_sensor_type",
        "outlier_plug_share",
        "publish_sensor_readings",
        "stream_range_alerts",
        "strict_replay_with_limit",
    ],
)
def test_query_result_is_unchanged_without_broadcast_joins(
    spark, no_broadcasts, sample_dir, name
):
    assert_same_rows(
        QUERIES[name](no_broadcasts, sample_dir), QUERIES[name](spark, sample_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name == "experiment_percentile_report":
        with pytest.raises(DataError, match="No file"):
            QUERIES[name](spark, empty_dir)
    else:
        expected = (
            run_sql(empty_dir, SQL_STATEMENTS[name]) if name in SQL_STATEMENTS else []
        )
        assert_same_rows(QUERIES[name](spark, empty_dir), expected)
