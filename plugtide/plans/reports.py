"""Reports on a folder of experiment timing files. A rerun overwrites outputs with the same prefix."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.errors import DataError
from plugtide.operators import experiments
from plugtide.scratch import materialize
from plugtide.sources.results import overwrite, write_report
from plugtide.sources.text_files import read_result_files

log = logging.getLogger(__name__)

_SKIP_REASONS = {
    "empty": "it has no data rows",
    "unreadable": "a row has more fields than the header",
    "bad_label": "a setting in its first row is no number",
}


def load_experiments(
    spark: SparkSession, folder: str, require_files: bool = True
) -> DataFrame:
    """Parse, label, materialize and validate the result files in ``folder``.

    Logs a warning with the reason for each file that the reports will skip.
    """
    parsed = experiments.parse_result_files(read_result_files(spark, folder))
    files = materialize(experiments.label_experiments(parsed))
    is_loaded = F.col("status") == "ok"
    stats = files.agg(
        F.count("*").alias("matched"),
        F.count_if(is_loaded).alias("loaded"),
        *(
            F.bool_or(is_loaded & F.array_contains("header", m)).alias(m)
            for m in experiments.TIMING_METRICS
        ),
    ).first()

    if require_files and not stats.matched:
        raise DataError(f"No file in {folder} matches {experiments.RESULT_FILE_GLOB}")
    if stats.loaded < stats.matched:
        for name, status in (
            files.filter(~is_loaded).select("file_name", "status").toLocalIterator()
        ):
            log.warning("Skipping %s: %s", name, _SKIP_REASONS[status])
    if stats.loaded and (
        missing_cols := [m for m in experiments.TIMING_METRICS if not stats[m]]
    ):
        raise DataError(f"No result file has the column {' or '.join(missing_cols)}")
    return files


def _write_percentiles(files: DataFrame, output_prefix: str) -> DataFrame:
    report = materialize(experiments.percentile_report(files))
    write_report(
        report, f"{output_prefix}_iter_total_percentiles", order_by="experiment"
    )
    return report


def _write_ecdf(files: DataFrame, output_prefix: str) -> DataFrame:
    points = experiments.ecdf_report(files)
    path = f"{output_prefix}_ecdf"
    overwrite(
        files.sparkSession, points.write.format("parquet").partitionBy("metric"), path
    )
    return (
        files.sparkSession.read.schema(points.schema)
        .parquet(path)
        .select(points.columns)
    )


def percentile_report(
    spark: SparkSession, folder: str, output_prefix: str
) -> DataFrame:
    """Write each experiment's iteration-time percentiles to ``<prefix>_iter_total_percentiles``."""
    return _write_percentiles(load_experiments(spark, folder), output_prefix)


def ecdf_report(spark: SparkSession, folder: str, output_prefix: str) -> DataFrame:
    """Write the ECDF points for both timing metrics to ``<prefix>_ecdf``, partitioned by metric."""
    return _write_ecdf(
        load_experiments(spark, folder, require_files=False), output_prefix
    )


def full_report(spark: SparkSession, folder: str, output_prefix: str) -> DataFrame:
    """Write both reports from a single scan of the files, and return the percentiles."""
    files = load_experiments(spark, folder)
    _write_ecdf(files, output_prefix)
    return _write_percentiles(files, output_prefix)
