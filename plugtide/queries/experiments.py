"""Queries over the timing files of benchmark experiments."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.operators import experiments
from plugtide.plans import reports, training
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import table_path
from plugtide.sources.text_files import read_result_files


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_result_files(spark, table_path(data_dir, "result_files"))


def label_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timing file's experiment label, or the reason it is excluded from reports."""
    labelled = experiments.label_experiments(
        experiments.parse_result_files(_files(spark, data_dir))
    )
    return labelled.select("file_name", "status", "experiment", "data_rows")


def load_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timing files with differing headers into a single typed DataFrame."""
    return experiments.extract_result_rows(
        experiments.parse_result_files(_files(spark, data_dir))
    )


def experiment_percentile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the iteration-time percentiles of every experiment."""
    prefix = f"{new_scratch_path(spark, 'report')}/timings"
    return reports.percentile_report(
        spark, table_path(data_dir, "result_files"), prefix
    )


def experiment_ecdf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the empirical CDF of both timing metrics for every experiment."""
    prefix = f"{new_scratch_path(spark, 'report')}/timings"
    return reports.ecdf_report(spark, table_path(data_dir, "result_files"), prefix)


def experiment_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute iteration-time speedup by executor count for each map/reduce configuration."""
    parsed = experiments.parse_result_files(_files(spark, data_dir))
    return experiments.compute_speedups(experiments.extract_valid_iterations(parsed))


def fit_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model iteration time from executor, map and reduce counts to help size future runs."""
    return training.train_runtime_model(
        _files(spark, data_dir), new_scratch_path(spark, "runtime")
    )
