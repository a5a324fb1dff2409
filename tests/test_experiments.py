"""Tests for experiment result files, timing reports and the runtime model."""

import csv
import json
import statistics

import numpy as np
import pytest

from plugtide.errors import DataError
from plugtide.plans import reports, training
from plugtide.queries import experiments as queries
from plugtide.schemas import RESULT_FILES_SCHEMA
from plugtide.sources.text_files import read_result_files
from tests import awkward_data
from tests.brute_force import group_by_key, result_files
from tests.support import assert_same_rows, read_table_rows, write_rows


def load_result_files(data_dir):
    return list(result_files(read_table_rows(data_dir, "result_files")))


def pool_timings(files, metric):
    timings_by_label = {}
    for file in files:
        if label := file.verdict()[1]:
            timings = [
                value for value in file.column(metric) or [] if value is not None
            ]
            timings_by_label[label] = sorted(timings_by_label.get(label, []) + timings)
    return timings_by_label


def expected_report(files):
    return [
        (
            label,
            len(timings),
            *(
                np.percentile(timings, [50, 90, 95, 99]).tolist()
                if timings
                else [None] * 4
            ),
        )
        for label, timings in pool_timings(files, "iter_total_s").items()
    ]


def times_by_setting(files):
    rows = [row[:4] for file in files if file.is_readable for row in file.table()]
    positive_rows = [row for row in rows if all(value and value > 0 for value in row)]
    valid_rows = [
        row for row in positive_rows if all(value.is_integer() for value in row[:3])
    ]
    return group_by_key((tuple(map(int, row[:3])), row[3]) for row in valid_rows)


def write_files(directory, files):
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_files_are_labelled_by_first_row(spark, data_dir):
    expected = [
        (file.name, *file.verdict(), len(file.rows))
        for file in load_result_files(data_dir)
    ]
    assert_same_rows(queries.label_result_files(spark, data_dir), expected)


def test_columns_are_aligned_by_name(spark, data_dir):
    readable_files = [file for file in load_result_files(data_dir) if file.is_readable]
    expected = [
        (f.name, n, *row) for f in readable_files for n, row in enumerate(f.table(), 1)
    ]
    assert_same_rows(queries.load_result_rows(spark, data_dir), expected)


def test_percentiles_per_experiment(spark, data_dir):
    actual_df = queries.experiment_percentile_report(spark, data_dir)
    assert_same_rows(actual_df, expected_report(load_result_files(data_dir)))


def test_ecdf_per_experiment(spark, data_dir):
    expected = [
        (label, metric, rank, seconds, rank / len(timings), len(timings))
        for metric in ("iter_total_s", "mapreduce_s")
        for label, timings in pool_timings(load_result_files(data_dir), metric).items()
        for rank, seconds in enumerate(timings, 1)
    ]
    assert_same_rows(queries.experiment_ecdf_report(spark, data_dir), expected)


def test_speedup_is_relative_to_lowest_executor_count(spark, data_dir):
    timings_by_setting = times_by_setting(load_result_files(data_dir))
    expected = []
    for setting, timings in timings_by_setting.items():
        baseline = min(
            other for other in timings_by_setting if other[:2] == setting[:2]
        )
        median = statistics.median(timings)
        speedup = statistics.median(timings_by_setting[baseline]) / median
        expected.append(
            (
                *setting,
                len(timings),
                median,
                baseline[2],
                speedup,
                speedup * baseline[2] / setting[2],
            )
        )
    assert_same_rows(queries.experiment_speedup(spark, data_dir), expected)


def test_runtime_model_matches_least_squares_over_all_rows(spark, data_dir):
    timings_by_setting = times_by_setting(load_result_files(data_dir))
    features = {(m, r, e): [1, 1 / e, m, r] for m, r, e in timings_by_setting}
    design_matrix = [
        features[setting]
        for setting, timings in timings_by_setting.items()
        for _ in timings
    ]
    coefficients = np.linalg.lstsq(
        design_matrix, np.concatenate(list(timings_by_setting.values()))
    )[0]
    expected = [
        (
            *setting,
            len(timings),
            statistics.fmean(timings),
            float(coefficients @ features[setting]),
        )
        for setting, timings in timings_by_setting.items()
    ]
    assert_same_rows(queries.fit_runtime_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    "settings",
    [
        [(10, 2, 3)],
        [(10, 1, 3), (20, 2, 3), (70, 7, 3)],
        [(10, 1, 1), (20, 2, 2), (70, 7, 3), (50, 5, 7)],
        [(10, 1, 1), (20, 1, 2), (10, 7, 3), (50, 5, 7), (5000, 2, 1)],
    ],
)
def test_runtime_model_fits_noiseless_data_even_with_collinear_settings(
    frame, tmp_path, settings
):
    runtimes = {(m, r, e): 4 + 90 / e + 0.25 * m - 0.5 * r for m, r, e in settings}
    text = "m,r,e,iter_total_s\n" + "".join(
        f"{m},{r},{e},{s!r}\n" * 3 for (m, r, e), s in runtimes.items()
    )
    fitted_df = training.train_runtime_model(
        frame([("results_1.csv", text)], RESULT_FILES_SCHEMA), str(tmp_path)
    )
    assert_same_rows(
        fitted_df,
        [(*setting, 3, seconds, seconds) for setting, seconds in runtimes.items()],
    )
    a, b, c, d = json.loads((tmp_path / "coefficients.json").read_text()).values()
    assert {
        (m, r, e): a + b / e + c * m + d * r for m, r, e in settings
    } == pytest.approx(runtimes)


def test_percentile_report_writes_single_sorted_csv(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "results", awkward_data.RESULT_FILES)
    expected = expected_report(result_files(awkward_data.RESULT_FILES.items()))
    report_df = reports.percentile_report(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(report_df, expected)
    hand_computed = [
        ("M10_R2_E5", 10, 5.5, 9.1, 9.55, 9.91),
        ("M50_R5", 3, 2.0, 3.6, 3.8, 3.96),
    ]
    assert_same_rows(
        report_df.filter("experiment IN ('M10_R2_E5', 'M50_R5')"), hand_computed
    )

    (output_file,) = (tmp_path / "out_iter_total_percentiles").glob("*.csv")
    header, *rows = csv.reader(output_file.read_text().splitlines())
    assert header == ["experiment", "n_iters", "p50", "p90", "p95", "p99"]
    assert [row[0] for row in rows] == sorted(row[0] for row in expected)
    assert "Skipping results_f.csv" in caplog.text


def test_report_rerun_overwrites_output_and_logs_every_skipped_file(
    spark, tmp_path, caplog
):
    header = "m,iter_total_s,mapreduce_s\n"
    for seconds, num_malformed in ((1, 0), (2, 1001)):
        files = [
            ("results_ok.csv", f"{header}3,{seconds},1"),
            ("results_label.csv", f"{header}x,1,1"),
        ]
        files += [
            (f"results_{n}.csv", f"{header}1,1,1,1") for n in range(num_malformed)
        ]
        reports.full_report(
            spark,
            write_rows(tmp_path / "in.parquet", files, RESULT_FILES_SCHEMA),
            f"{tmp_path}/out",
        )
    output_df = spark.read.csv(f"{tmp_path}/out_iter_total_percentiles", header=True)
    assert_same_rows(output_df.select("experiment", "p50"), [("M3", "2.0")])
    assert spark.read.parquet(f"{tmp_path}/out_ecdf").count() == 2
    assert caplog.text.count("more fields than the header") == 1001
    assert "Skipping results_label.csv" in caplog.text


def test_read_result_files_includes_empty_files(spark, tmp_path):
    files = {"results_a b+%.csv": "", "results_é +.csv": "m\n1"}
    assert_same_rows(
        read_result_files(spark, write_files(tmp_path / "in", files)),
        list(files.items()),
    )


def test_byte_order_mark_in_header_is_ignored(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"results_1.csv": "﻿m,iter_total_s,mapreduce_s\n3,1,1"}
    )
    assert (
        reports.percentile_report(spark, input_dir, str(tmp_path / "out"))
        .first()
        .experiment
        == "M3"
    )


@pytest.mark.parametrize("report", [reports.percentile_report, reports.ecdf_report])
def test_report_fails_when_metric_is_missing_from_all_loaded_files(
    spark, tmp_path, report
):
    files = {"results_1.csv": "iter_total_s\n1\n", "results_2.csv": "mapreduce_s\n"}
    with pytest.raises(DataError, match="mapreduce_s"):
        report(spark, write_files(tmp_path / "results", files), str(tmp_path / "out"))


def test_report_fails_when_directory_has_no_result_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "results", {"notes.csv": "iter_total_s\n1\n"})
    with pytest.raises(DataError, match="No file"):
        reports.percentile_report(spark, input_dir, str(tmp_path / "out"))
