"""Test iterative estimators against brute-force references, and ML models against held-out data."""

import json
import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from plugtide.functions.times import parse_instant, utc_date, utc_minute
from plugtide.models import levels, load_shapes
from plugtide.plans import training
from plugtide.queries import loads, plugs, sensors, sql_parts
from plugtide.schemas import PLUG_READINGS_SCHEMA, SENSOR_READINGS_SCHEMA
from plugtide.sources.dataset import read_table
from tests.brute_force import (
    compute_clipped_stats,
    group_by_key,
    parse_timestamp,
    is_finite,
    estimate_load_levels,
)
from tests.support import (
    assert_same_rows,
    at,
    make_plug_reading,
    collect_rows,
    run_sql,
    read_table_rows,
)

HOUR, DAY = 3600, 86_400


def test_power_states(spark, data_dir):
    load_sql = f"SELECT {sql_parts.PLUG_KEY}, value FROM {sql_parts.FINITE_READINGS} WHERE property = 1"
    values_by_plug = group_by_key(
        (row[:3], row[3]) for row in collect_rows(run_sql(data_dir, load_sql))
    )
    expected = [
        (*plug, *estimate_load_levels(values))
        for plug, values in values_by_plug.items()
    ]
    assert_same_rows(plugs.plug_power_states(spark, data_dir), expected)


def test_clipped_baselines(spark, data_dir):
    readings = read_table_rows(data_dir, "sensor_readings")
    values_by_sensor = group_by_key(
        row[1:3] for row in readings if row[1] is not None and is_finite(row[2])
    )
    expected = [
        (sensor, *compute_clipped_stats(values))
        for sensor, values in values_by_sensor.items()
    ]
    assert_same_rows(sensors.clipped_sensor_baselines(spark, data_dir), expected)


@pytest.fixture(scope="module")
def hard_groups():
    rng = random.Random(2)
    return [
        [0.1] * 30,
        [7.0],
        [1.0, 2.0, 3.0],
        [rng.lognormvariate(0, 1.5) for _ in range(400)],
        [0.0, 1.0] * 200 + [1e15, 2e15, 3e15, -1e38],
        [1e6 + rng.random() for _ in range(50)],
        [0.0] * 40 + [4.0**n for n in range(25)],
    ]


@pytest.mark.parametrize("max_splits", [20, 2])
def test_power_states_handle_edge_cases(frame, hard_groups, max_splits):
    rows = [
        make_plug_reading(0, v, plug=(n, 0, 0))
        for n, values in enumerate(hard_groups)
        for v in values
    ]
    actual = levels.estimate_power_states(frame(rows, PLUG_READINGS_SCHEMA), max_splits)
    assert_same_rows(
        actual,
        [
            (n, 0, 0, *estimate_load_levels(vs, max_splits))
            for n, vs in enumerate(hard_groups)
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_reading_at_threshold_is_off_regardless_of_group_size_and_order(
    frame, partitions
):
    values = [0.2, 0.3, 0.3, 0.5, 0.6, 0.7, 0.7, 0.7]
    sizes = [*range(1, 40), 13_000]
    rows = [
        make_plug_reading(0, value, plug=(n, 0, 0))
        for n in sizes
        for value in values * n
    ]
    random.Random(partitions).shuffle(rows)
    actual = levels.estimate_power_states(
        frame(rows, PLUG_READINGS_SCHEMA).repartition(partitions)
    )
    assert_same_rows(actual, [(n, 0, 0, 8 * n, 4 * n, 0.325, 0.675) for n in sizes])


def test_power_states_are_exact_when_thresholds_fall_within_bands(frame):
    rng = random.Random(5)
    groups = [
        [rng.lognormvariate(0, sigma) for _ in range(20_000)] for sigma in (0.1, 1.0)
    ]
    rows = [
        make_plug_reading(0, v, plug=(n, 0, 0))
        for n, values in enumerate(groups)
        for v in values
    ]
    actual = levels.estimate_power_states(
        frame(rows, PLUG_READINGS_SCHEMA), max_splits=6
    )
    assert_same_rows(
        actual,
        [
            (n, 0, 0, *estimate_load_levels(values, 6))
            for n, values in enumerate(groups)
        ],
    )


def test_multiple_splits_use_single_aggregation_pass(frame, monkeypatch):
    values = [float(n**4) for n in range(250)]
    assert estimate_load_levels(values, 4) != estimate_load_levels(values)
    calls = []
    original = levels.IterativeEstimator.totals_by_group
    monkeypatch.setattr(
        levels.IterativeEstimator,
        "totals_by_group",
        lambda *args: calls.append(args) or original(*args),
    )
    rows = [make_plug_reading(0, value, plug=(1, 0, 0)) for value in values]
    rows += [
        make_plug_reading(0, value, plug=(2, 0, 0))
        for value in (-1.7e308, 1.7e308, 1.7e308)
    ]
    actual = levels.estimate_power_states(frame(rows, PLUG_READINGS_SCHEMA))
    assert_same_rows(
        actual,
        [(1, 0, 0, *estimate_load_levels(values)), (2, 0, 0, 3, 2, -1.7e308, 1.7e308)],
    )
    assert len(calls) == 1


def test_baselines_handle_edge_cases_and_extreme_values(frame, hard_groups):
    groups = [
        *hard_groups,
        [20 + n / 100 for n in range(99)] + [1e200],
        [0.0, 1e-200],
        [-1.7e308, 1.7e308],
    ]
    rows = [
        ("d", str(n), v, None, None, "s")
        for n, values in enumerate(groups)
        for v in values
    ]
    actual = collect_rows(
        levels.compute_sigma_clipped_baselines(frame(rows, SENSOR_READINGS_SCHEMA))
    )
    expected = [
        (str(n), *compute_clipped_stats(values)) for n, values in enumerate(groups)
    ]
    assert max(row[3] for row in expected) == 10
    assert_same_rows(actual, expected)
    assert expected[-2] in actual


def assert_converged(shapes, clusters, distances):
    """Assert that each shape is assigned to its nearest centroid at the reported distance, and return the centroids."""
    shapes, clusters = np.array(shapes), np.array(clusters)
    num_clusters = min(5, len(np.unique(shapes, axis=0)))
    assert set(clusters) == set(range(num_clusters))
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert centroid_distances[np.arange(len(shapes)), clusters] == pytest.approx(
        distances, abs=1e-9
    )
    assert all(centroid_distances.min(axis=1) >= np.array(distances) - 0.001)
    return centroids


def test_clusters_plugs_by_daily_load_shape(spark, data_dir, tmp_path):
    hourly_sql = f"""SELECT {sql_parts.PLUG_KEY}, hour(measured_at), avg(value)
                 FROM {sql_parts.TIMESTAMPED_READINGS} WHERE property = 1 GROUP BY ALL"""
    by_plug = group_by_key(
        (row[:3], row[3:]) for row in collect_rows(run_sql(data_dir, hourly_sql))
    )
    means = {
        plug: np.array([dict(hourly).get(h, 0) for h in range(24)])
        for plug, hourly in by_plug.items()
    }

    actual = collect_rows(
        training.cluster_plugs(
            read_table(spark, data_dir, "plug_readings"), str(tmp_path)
        )
    )
    expected = [
        (*plug, float(hourly.sum()))
        for plug, hourly in means.items()
        if hourly.sum() > 0
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    shapes = [means[row[:3]] / row[3] for row in actual]
    centroids = assert_converged(
        shapes, [row[4] for row in actual], [row[5] for row in actual]
    )
    assert np.allclose(json.loads((tmp_path / "centres.json").read_text()), centroids)


@pytest.mark.parametrize("distinct_shapes", [1, 3, 6])
def test_no_empty_clusters_given_enough_distinct_shapes(
    frame, monkeypatch, distinct_shapes
):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [np.zeros(24), np.full(24, 9.0)]
    )
    hours = [0] * 40 + list(range(distinct_shapes))
    rows = [
        make_plug_reading(hour * HOUR, 1.0 + n, plug=(n, 0, 0))
        for n, hour in enumerate(hours)
    ]
    clustered_df, _ = load_shapes.cluster_shapes(
        load_shapes.load_shapes(frame(rows, PLUG_READINGS_SCHEMA))
    )
    actual = sorted(collect_rows(clustered_df))
    assert_converged(
        np.eye(24)[hours], [row[4] for row in actual], [row[5] for row in actual]
    )


def test_forecast_covers_last_day_for_houses_with_training_data(spark, data_dir):
    expected_sql = f"""
        WITH hourly AS (SELECT *, hour_start::DATE = max(hour_start::DATE) OVER () AS is_test
                        FROM {sql_parts.HOURLY_LOAD})
        SELECT house_id, hour_start, load_w,
               avg(load_w) FILTER (NOT is_test) OVER (PARTITION BY house_id) AS baseline
        FROM hourly QUALIFY is_test AND baseline IS NOT NULL"""
    actual = collect_rows(loads.learn_house_load_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in actual], run_sql(data_dir, expected_sql))
    assert all(is_finite(row[4]) for row in actual)


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    readings_df = read_table(spark, sample_dir, "plug_readings")
    forecast_df = training.train_day_ahead(readings_df, str(tmp_path))
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_rows(forecast_df)]
    ).T
    errors = {
        "model_mae": abs(predicted - actual).mean(),
        "baseline_mae": abs(baseline - actual).mean(),
    }
    assert errors["model_mae"] <= 0.55 * errors["baseline_mae"]
    saved_metrics = json.loads((tmp_path / "errors.json").read_text())
    assert saved_metrics == pytest.approx(errors | {"test_rows": len(actual)})
    assert LinearRegressionModel.load(str(tmp_path / "model")).numFeatures == 3

    is_test = (
        utc_date("measured_at") == forecast_df.select(utc_date("hour_start")).first()[0]
    )
    perturbed_df = readings_df.withColumn(
        "value", F.col("value") * F.when(is_test, -50).otherwise(1)
    )
    rerun_df = training.train_day_ahead(perturbed_df, str(tmp_path / "again"))
    assert_same_rows(rerun_df.drop("actual_load"), forecast_df.drop("actual_load"))


def test_forecast_handles_single_training_hour(frame, tmp_path):
    rows = [
        make_plug_reading(0, 5.0),
        make_plug_reading(DAY, 9.0),
        make_plug_reading(DAY, 1.0, plug=(2, 0, 0)),
    ]
    forecast_df = training.train_day_ahead(
        frame(rows, PLUG_READINGS_SCHEMA), str(tmp_path)
    )
    assert_same_rows(forecast_df, [(1, at(DAY), 9.0, 5.0, 5.0)])


def test_classifier_predicts_known_types_for_held_out_and_unlabelled_readings(
    spark, data_dir
):
    expected, known_types = [], set()
    for device, sensor, value, units, ts, _ in read_table_rows(
        data_dir, "sensor_readings"
    ):
        if is_finite(value) and (event_time := parse_timestamp(ts)):
            if sensor is not None and event_time.timestamp() // 60 % 5:
                known_types.add(sensor)
            else:
                expected.append(
                    (
                        device,
                        ts,
                        value,
                        units,
                        sensor,
                        "test" if sensor else "unlabelled",
                    )
                )
    actual = collect_rows(sensors.learn_sensor_type(spark, data_dir))
    assert_same_rows([row[:6] for row in actual], expected)
    assert {row[6] for row in actual} <= known_types
    assert all(
        len(set(types)) == 1
        for types in group_by_key((row[2:4], row[6]) for row in actual).values()
    )


def test_classifier_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    readings_df = read_table(spark, sample_dir, "sensor_readings")
    classified_df = training.train_sensor_classifier(readings_df, str(tmp_path))
    is_correct = [
        row[4] == row[6] for row in collect_rows(classified_df) if row[5] == "test"
    ]
    assert np.mean(is_correct) >= 0.97
    saved_metrics = json.loads((tmp_path / "accuracy.json").read_text())
    assert saved_metrics == pytest.approx(
        {"test_rows": len(is_correct), "accuracy": np.mean(is_correct)}
    )

    is_test = utc_minute(parse_instant(F.col("ts"))) % 5 == 0
    corrupted_label = F.when(is_test, F.reverse("sensor_type")).otherwise(
        F.col("sensor_type")
    )
    rerun_df = training.train_sensor_classifier(
        readings_df.withColumn("sensor_type", corrupted_label), f"{tmp_path}/2"
    )
    assert_same_rows(rerun_df.drop("sensor_type"), classified_df.drop("sensor_type"))


@pytest.mark.parametrize(("training_minutes", "predicted"), [([1], "temp"), ([], None)])
def test_unseen_units_fall_back_to_majority_class(
    frame, tmp_path, training_minutes, predicted
):
    rows = [
        ("d", "temp", 20.0, "C", at(60 * m).isoformat(), "s") for m in training_minutes
    ]
    rows.append(("d", None, -1e308, "furlong", at(0).isoformat(), "s"))
    classified_df = training.train_sensor_classifier(
        frame(rows, SENSOR_READINGS_SCHEMA), str(tmp_path)
    )
    assert [row.predicted_type for row in classified_df.collect()] == [predicted]


def test_injected_faults_rank_above_all_normal_days(frame):
    rng = random.Random(4)
    faults = {
        (0, 3): lambda hour: 400.0,
        (1, 5): lambda hour: 0.0,
        (2, 1): lambda hour: hour * 150.0,
    }
    rows = []
    for house in range(12):
        for day in range(8):
            load_fn = faults.get(
                (house, day), lambda hour: 400.0 if 17 <= hour < 22 else 3.0
            )
            rows += [
                make_plug_reading(
                    day * DAY + h * HOUR,
                    load_fn(h) * rng.uniform(0.9, 1.1),
                    plug=(house, 0, 0),
                )
                for h in range(24)
            ]
    ranked_rows = training.rank_abnormal_days(
        frame(rows, PLUG_READINGS_SCHEMA)
    ).collect()
    abnormal_ranks = {
        (row.house_id, row.day): row.rank for row in ranked_rows if row.is_abnormal
    }
    assert len(ranked_rows) == 12 * 8
    assert set(abnormal_ranks) == {
        (house, date(2025, 3, 3 + day)) for house, day in faults
    }
    assert sorted(abnormal_ranks.values()) == [1, 2, 3]


def test_outage_is_abnormal_and_new_plug_is_unscored(frame):
    hours = [
        day * 24 + hour for day in range(6) for hour in range(3 if day == 2 else 24)
    ]
    rows = [make_plug_reading(hour * HOUR, 50.0) for hour in hours] + [
        make_plug_reading(0, 1.0, plug=(2, 0, 0))
    ]
    actual = training.rank_abnormal_days(frame(rows, PLUG_READINGS_SCHEMA)).filter(
        "status != 'scored' OR is_abnormal"
    )
    expected = [
        (1, 1, "hours_only", "hours", 3.0, 24.0, True),
        (None, 2, "too_few_days", None, None, None, False),
    ]
    assert_same_rows(
        actual.select(
            "rank", "house_id", "status", "trait", "observed", "usual", "is_abnormal"
        ),
        expected,
    )


def test_returns_one_row_per_plug_day_ranked_by_score(spark, sample_dir):
    plug_days = plugs.detect_abnormal_plug_days(spark, sample_dir).collect()
    expected_sql = f"SELECT DISTINCT {sql_parts.PLUG_KEY}, measured_at::DATE FROM {sql_parts.TIMESTAMPED_READINGS} WHERE property = 1"
    assert_same_rows([row[1:5] for row in plug_days], run_sql(sample_dir, expected_sql))
    ranked_rows = [row for row in plug_days if row.status != "too_few_days"]
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in ranked_rows)
        for row in ranked_rows
    )
