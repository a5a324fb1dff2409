"""Verify that skew-handling operators return the same results regardless of how hot keys are partitioned."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugtide.functions.times import floor_time
from plugtide.operators import ordered, ranks, sessions, skew
from plugtide.operators.messages import route_sensor_readings
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, at, collect_rows

SLICE_WIDTHS = [1, 7, 60, 10**6]
SERIES_SCHEMA = "key string, time timestamp, value double"


@pytest.fixture(scope="module")
def series():
    """Return three sorted time series: a hot key with most rows, a sparse key and a single-row key."""
    rng = random.Random(3)
    return {
        key: [
            (at(s), rng.choice([1.0, 1.0, 1.0, 2.0]))
            for s in sorted(rng.sample(range(600), n))
        ]
        for key, n in {"hot": 300, "sparse": 12, "single": 1}.items()
    }


def flatten_series(series):
    return [(key, *point) for key, points in series.items() for point in points][::-1]


@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_lag_and_lead_cross_slice_boundaries(frame, series, width):
    df = frame(flatten_series(series), SERIES_SCHEMA)
    for transform in (ordered.with_previous, ordered.with_next):
        df = transform(df, ["key"], "time", floor_time("time", width), ["time"])
    expected = []
    for key, points in series.items():
        times = [None, *(time for time, _ in points), None]
        expected += [
            (key, *adjacent_times)
            for adjacent_times in zip(times, times[1:], times[2:])
        ]
    assert_same_rows(
        df.select("key", "previous.time", "time", "next.time").toDF(*"abcd"), expected
    )


@pytest.mark.parametrize("few_probes", [False, True])
@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_aggregate_as_of_includes_events_at_or_before_probe_time(
    frame, series, width, few_probes
):
    events = [
        (key, time, time.timestamp() % 97) for key, time, _ in flatten_series(series)
    ]
    probes = [
        (key, at(s))
        for key in [*series, "unknown"]
        for s in [*range(-5, 700, 13), 8, 8]
    ]
    actual = ordered.aggregate_as_of(
        frame(probes, "key string, time timestamp"),
        frame(events, SERIES_SCHEMA),
        ["key"],
        "time",
        floor_time("time", width),
        {"value": F.sum("value")},
        few_probes,
    )
    as_of_values = [
        [v for k, t, v in events if k == key and t <= time] for key, time in probes
    ]
    assert_same_rows(
        actual, [(*p, sum(vs) if vs else None) for p, vs in zip(probes, as_of_values)]
    )


@pytest.mark.parametrize("max_gap_s", [None, 3])
@pytest.mark.parametrize("width", SLICE_WIDTHS)
def test_runs_are_merged_across_slice_boundaries(frame, series, width, max_gap_s):
    df = frame(flatten_series(series), SERIES_SCHEMA)
    actual = ordered.find_runs(
        df, ["key"], "time", floor_time("time", width), "value", max_gap_s
    )
    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for (prev_time, prev_value), (time, value) in itertools.pairwise(points):
            if value != prev_value or (
                max_gap_s and (time - prev_time).seconds > max_gap_s
            ):
                runs.append([])
            runs[-1].append((time, value))
        expected += [(key, run[0][1], run[0][0], run[-1][0], len(run)) for run in runs]
    assert_same_rows(actual, expected)


def test_nested_span_does_not_end_session(frame):
    spans = [(0, 100), (10, 20), (110, 110), (120.000001, 130), (120.000001, 121)]
    rows = [("a", at(start), at(end), 1) for start, end in spans]
    schema = "key string, started_at timestamp, ended_at timestamp, readings bigint"
    merged = sessions.merge_spans(frame(rows, schema), ["key"], gap_s=10)
    assert_same_rows(
        merged, [("a", at(0), at(110), 3), ("a", at(120.000001), at(130), 2)]
    )


@pytest.fixture(scope="module")
def spread_values():
    rng = random.Random(5)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "narrow": [230 + rng.random() * 1e-6 for _ in range(200)],
        "tied": [0.0] * 150 + [-0.0, 5e-324, -5e-324, 1.0, 1.0],
        "single": [4.0],
        None: [2.0, 2.0, 4.0],
    }
    return [(key, value) for key, values in groups.items() for value in values]


def test_percentiles_match_numpy(frame, spread_values):
    percentiles = [0, 1, 50, 95, 100]
    actual = ranks.percentiles(
        frame(spread_values, "key string, x double"), ["key"], "x", percentiles
    )
    groups = group_by_key(spread_values).items()
    assert_same_rows(
        actual,
        [(k, len(xs), *np.percentile(xs, percentiles).tolist()) for k, xs in groups],
    )


def test_ecdf_gives_tied_values_consecutive_ranks(frame, spread_values):
    actual = ranks.ecdf(frame(spread_values, "key string, x double"), ["key"], "x")
    expected = {
        (key, rank, x, rank / len(xs), len(xs))
        for key, xs in group_by_key(spread_values).items()
        for rank, x in enumerate(sorted(xs), 1)
    }
    assert set(collect_rows(actual)) == expected
    assert actual.count() == len(expected)


def test_repeat_rows_distributes_copies_across_partitions(frame):
    repeated = skew.repeat_rows(
        frame([("hot", 1000), ("rare", 1)], "key string, n bigint"), "n", 30
    )
    assert_same_rows(
        repeated.drop("n"), [("rare", 1), *(("hot", n + 1) for n in range(1000))]
    )
    partition_sizes = [
        size for _, size in repeated.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 400


def test_broadcast_if_small_respects_size_threshold(spark, frame, capsys):
    lookup = frame([(n, "x" * 100) for n in range(50)], "id bigint, name string")
    for limit_bytes, strategy in [
        (10_000, "BroadcastHashJoin"),
        (1000, "SortMergeJoin"),
    ]:
        joined = spark.range(100).join(
            skew.broadcast_if_small(lookup, limit_bytes), "id"
        )
        joined.explain()
        assert strategy in capsys.readouterr().out
        assert joined.count() == 50


def test_hot_device_is_split_across_partitions_when_configs_cannot_be_broadcast(
    no_broadcasts,
):
    readings = no_broadcasts.range(60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS device_id",
        "double(id) AS value",
        *(f"'x' AS {name}" for name in ("sensor_type", "units", "ts", "source")),
    )
    configs = no_broadcasts.range(1000).selectExpr(
        "string(id) AS device_id", "'shared' AS topic_mode", "'device' AS key_strategy"
    )
    routed = route_sensor_readings(readings, configs).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(
        task
        for device, task in collect_rows(routed.select("device_id", "task"))
        if device == "0"
    )
    assert rows_per_task.total() == 20_000
    assert max(rows_per_task.values()) <= 5000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_lookup_join_matches_standard_join(no_broadcasts, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 2 WHEN id % 5 > 0 THEN id END AS key"
    facts = no_broadcasts.range(30_000, numPartitions=4).selectExpr(key_expr, "id")
    lookup = no_broadcasts.range(0, 30_000, 2).selectExpr(
        "int(id) AS key", "-id AS found"
    )
    assert_same_rows(
        skew.lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(frame):
    left = frame(
        [(1, n) for n in range(2000)] + [(2, 0), (3, 0), (None, 0)],
        "key bigint, a bigint",
    )
    right = frame(
        [(1, n) for n in range(5)] + [(2, 0), (2, 0), (4, 0), (None, 0)],
        "key bigint, b bigint",
    )
    joined = skew.salted_join(left, right, ["key"], per_lane=20)
    assert_same_rows(joined, left.join(right, "key"))
    rows_per_task = (
        joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in rows_per_task) < 10_000 / 4
