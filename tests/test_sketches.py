"""Verify that sketch estimates match exact results within their stated error bounds."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from plugtide.operators import sketches
from plugtide.queries import broker, loads, plugs, sensors, sql_parts
from plugtide.schemas import PLUG_READINGS_SCHEMA
from tests.brute_force import group_by_key, is_finite
from tests.support import make_plug_reading, collect_rows, run_sql, read_table_rows

RANK_ERROR = 0.005


def assert_near_ranks(values, percentiles, estimates):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates, strict=True):
        assert estimate in values
        assert (values <= estimate).mean() >= percentile / 100 - RANK_ERROR
        assert (values < estimate).mean() <= percentile / 100 + RANK_ERROR


def assert_frequent_items(actual, records):
    reported = {(topic, key): metrics for topic, key, *metrics in collect_rows(actual)}
    topic_counts = Counter(topic for topic, _ in records)
    key_counts = Counter((topic, key.hex().upper()) for topic, key in records)
    assert {
        key for key, count in key_counts.items() if count >= 0.01 * topic_counts[key[0]]
    } <= set(reported)
    for key, (estimate, topic_count) in reported.items():
        assert topic_count == topic_counts[key[0]]
        assert key_counts[key] >= 0.005 * topic_count >= abs(estimate - key_counts[key])


def test_load_percentiles(spark, data_dir):
    load_sql = (
        f"SELECT house_id, value FROM {sql_parts.FINITE_READINGS} WHERE property = 1"
    )
    readings = collect_rows(run_sql(data_dir, load_sql))
    values_by_house = group_by_key(readings) | {None: [value for _, value in readings]}
    actual = collect_rows(loads.approx_load_percentiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(
        (h, len(values)) for h, values in values_by_house.items()
    )
    for house, _, *estimates in actual:
        assert_near_ranks(values_by_house[house], [50, 90, 95, 99], estimates)


def test_sensor_ecdf(spark, data_dir):
    readings = read_table_rows(data_dir, "sensor_readings")
    values_by_sensor = group_by_key(
        row[1:3] for row in readings if row[1] is not None and is_finite(row[2])
    )
    ecdfs = group_by_key(
        (row[0], row[1:])
        for row in collect_rows(sensors.approx_sensor_ecdf(spark, data_dir))
    )
    assert ecdfs.keys() == values_by_sensor.keys()
    for sensor, points in ecdfs.items():
        percentiles, estimates, counts = zip(*sorted(points))
        assert percentiles == tuple(range(1, 101))
        assert set(counts) == {len(values_by_sensor[sensor])}
        assert_near_ranks(values_by_sensor[sensor], percentiles, estimates)


def test_frequent_keys(spark, data_dir):
    keyed_records = [
        (row[0], row[3])
        for row in read_table_rows(data_dir, "broker_messages")
        if row[3] is not None
    ]
    assert_frequent_items(broker.approx_frequent_keys(spark, data_dir), keyed_records)


def test_frequent_keys_are_detected_when_cardinality_exceeds_sketch_capacity(frame):
    keys = (
        [b"hot"] * 30_000
        + [b""] * 1000
        + [b"rare"] * 499
        + [b"%d" % n for n in range(68_501)]
    )
    random.Random(6).shuffle(keys)
    records = [("t", key) for key in keys]
    messages = frame(records, "topic string, msg_key binary").repartition(3)
    assert_frequent_items(sketches.frequent_keys(messages), records)


def test_active_plugs(spark, data_dir):
    activity_sql = f"""SELECT measured_at::DATE, {sql_parts.PLUG_KEY} FROM {sql_parts.IDENTIFIED_READINGS}
                WHERE measured_at IS NOT NULL"""
    plugs_by_day = group_by_key(
        (row[0], row[1:]) for row in collect_rows(run_sql(data_dir, activity_sql))
    )
    actual = sorted(collect_rows(plugs.approx_active_plugs(spark, data_dir)))
    seen_plugs = set()
    assert [row[:2] for row in actual] == sorted(
        (day, len(plug_keys)) for day, plug_keys in plugs_by_day.items()
    )
    for day, _, *estimates in actual:
        seen_plugs |= set(plugs_by_day[day])
        exact_counts = [
            len(set(plugs_by_day[day])),
            len({plug[0] for plug in plugs_by_day[day]}),
            len(seen_plugs),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_sketches_merge_over_date_range(frame):
    rows = [
        make_plug_reading(day * 86_400, None, plug=(n // 4, 0, n % 4))
        for day in range(3)
        for n in range(day * 10_000, day * 10_000 + 20_000)
    ]
    daily_sketches = sketches.daily_activity(frame(rows, PLUG_READINGS_SCHEMA))
    actual = sketches.activity_between(
        daily_sketches, date(2025, 3, 4), date(2025, 3, 9)
    ).first()
    assert list(actual) == pytest.approx([40_000, 30_000, 7500], rel=0.03)
