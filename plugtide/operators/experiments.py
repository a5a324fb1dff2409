"""Align, label and summarize the timing files of benchmark experiments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.numbers import parse_decimal, integer_or_null
from plugtide.functions.text import csv_fields, lower_ascii, matches_glob
from plugtide.operators.ranks import ecdf, percentiles
from plugtide.operators.readings import filter_not_null

RESULT_FILE_GLOB = "results_*.csv"
# Each setting's prefix in the experiment label. Prefixes are also accepted as column aliases.
SETTING_LABEL_PREFIXES = {"maps": "M", "reduces": "R", "executors": "E"}
TIMING_METRICS = ("iter_total_s", "mapreduce_s")
DEFAULT_EXPERIMENT_LABEL = "exp"


def parse_result_files(files: DataFrame) -> DataFrame:
    """Parse each result file into a lowercase ``header``, ``rows`` of fields and an ``is_readable`` flag."""
    text = F.regexp_replace("file_text", "\\A\N{ZERO WIDTH NO-BREAK SPACE}", "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))
    result_files = files.filter(matches_glob(F.col("file_name"), RESULT_FILE_GLOB))
    return with_column_evaluated_once(
        result_files, "cells", F.transform(lines, csv_fields)
    ).select(
        "file_name",
        F.transform(F.get("cells", 0), lower_ascii).alias("header"),
        F.expr("slice(cells, 2, size(cells)) AS rows"),
        F.expr("forall(cells, row -> size(row) <= size(cells[0])) AS is_readable"),
    )


def _header_position(column: str) -> Column:
    """Return the 1-based header position of the column or its alias, or null if neither is present."""
    names = [column.lower(), *SETTING_LABEL_PREFIXES.get(column, "").lower()]
    positions = (F.nullifzero(F.array_position("header", name)) for name in names)
    return F.coalesce(*positions).cast("int")


def label_experiments(parsed: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, if it is ``ok``, an ``experiment`` label derived from its first row."""

    def format_label_part(prefix: Column, position: Column) -> Column:
        number = parse_decimal(F.try_element_at(F.get("rows", 0), position))
        label_part = F.when(
            number.isNotNull(), F.format_string("%s%.0f", prefix, number - number % 1)
        )
        return F.when(position.isNull(), "").otherwise(label_part)

    parts = F.zip_with(
        F.lit(list(SETTING_LABEL_PREFIXES.values())),
        F.array(*map(_header_position, SETTING_LABEL_PREFIXES)),
        format_label_part,
    )
    status = """CASE WHEN size(rows) = 0 THEN 'empty'
                     WHEN NOT is_readable THEN 'unreadable'
                     WHEN exists(_parts, part -> part IS NULL) THEN 'bad_label'
                     ELSE 'ok' END"""
    label = f"coalesce(nullif(array_join(array_remove(_parts, ''), '_'), ''), '{DEFAULT_EXPERIMENT_LABEL}')"
    return (
        with_column_evaluated_once(parsed, "_parts", parts)
        .withColumn("status", F.expr(status))
        .withColumn("experiment", F.expr(f"if(status = 'ok', {label}, NULL)"))
        .withColumn("data_rows", F.size("rows").cast("bigint"))
        .drop("_parts")
    )


def extract_result_rows(
    parsed: DataFrame,
    columns: Sequence[str] = (*SETTING_LABEL_PREFIXES, *TIMING_METRICS),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Combine the rows of all readable files into one numeric table, aligned by column name.

    Missing, non-numeric and non-finite fields become null. ``keep`` lists file-level columns to pass through.
    """
    positions = {
        f"_at{i}": _header_position(column) for i, column in enumerate(columns)
    }
    numeric_cols = [
        parse_decimal(F.try_element_at("fields", position)).alias(column)
        for position, column in zip(positions, columns)
    ]
    return (
        parsed.filter("is_readable")
        .withColumns(positions)
        .select(
            "file_name",
            *keep,
            *positions,
            F.posexplode("rows").alias("index", "fields"),
        )
        .select(
            F.col("file_name").alias("source_csv"),
            F.expr("index + 1L AS row_no"),
            *keep,
            *numeric_cols,
        )
    )


def extract_labelled_timings(
    labelled: DataFrame, metrics: Sequence[str] = TIMING_METRICS
) -> DataFrame:
    """Unpivot labelled timings into ``experiment``, ``metric`` and ``seconds`` (null if missing or invalid)."""
    rows = extract_result_rows(
        labelled.filter("status = 'ok'"), metrics, keep=["experiment"]
    )
    return rows.unpivot("experiment", list(metrics), "metric", "seconds")


def percentile_report(labelled: DataFrame, metric: str = "iter_total_s") -> DataFrame:
    """Compute exact percentiles of a timing metric per experiment; null for experiments with no valid timings."""
    timings = filter_not_null(extract_labelled_timings(labelled, [metric]), "seconds")
    return (
        filter_not_null(labelled.select("experiment"), "experiment")
        .distinct()
        .join(percentiles(timings, ["experiment"], "seconds"), "experiment", "left")
        .withColumnRenamed("n", "n_iters")
        .fillna({"n_iters": 0})
    )


def ecdf_report(
    labelled: DataFrame, metrics: Sequence[str] = TIMING_METRICS
) -> DataFrame:
    """Compute the empirical CDF of each timing metric per experiment."""
    timings = filter_not_null(extract_labelled_timings(labelled, metrics), "seconds")
    return ecdf(timings, ["experiment", "metric"], "seconds")


def extract_valid_iterations(parsed: DataFrame) -> DataFrame:
    """Return the rows whose settings are positive integers and whose duration is positive."""
    columns = [*SETTING_LABEL_PREFIXES, "iter_total_s"]
    return (
        extract_result_rows(parsed, columns)
        .select(
            *(
                integer_or_null(F.col(name)).alias(name)
                for name in SETTING_LABEL_PREFIXES
            ),
            "iter_total_s",
        )
        .filter(" AND ".join(f"{name} > 0" for name in columns))
    )


def compute_speedups(iterations: DataFrame) -> DataFrame:
    """Compute speedup and efficiency from median times, using the lowest executor count as the baseline."""
    baseline_window = Window.partitionBy("maps", "reduces").orderBy("executors")
    return (
        percentiles(
            iterations, list(SETTING_LABEL_PREFIXES), "iter_total_s", percents=[50]
        )
        .toDF(*SETTING_LABEL_PREFIXES, "n_iters", "median_s")
        .withColumn("base_executors", F.first("executors").over(baseline_window))
        .withColumn(
            "speedup", F.first("median_s").over(baseline_window) / F.col("median_s")
        )
        .withColumn("efficiency", F.expr("speedup * base_executors / executors"))
    )
