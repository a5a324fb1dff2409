"""Text readers for recorded plug files, timing files and sensor profiles."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugtide.operators.skew import broadcast_if_small
from plugtide.schemas import PLUG_LINES_SCHEMA, RESULT_FILES_SCHEMA
from plugtide.scratch import materialize
from plugtide.session import set_defaults
from plugtide.sources.dataset import stream_files

# At one row per 128 MB split, this broadcast limit covers 100 TB of text that would otherwise be shuffled.
_SPLIT_TABLE_LIMIT_BYTES = 256 << 20


def is_parquet(path: str) -> bool:
    """Return whether the path refers to a Parquet table of file contents rather than the raw files."""
    return path.rstrip("/").endswith(".parquet")


def _file_metadata_column(field_name: str) -> Column:
    """Return the decoded ``file_name`` or ``file_path`` metadata field, which Spark reports URL-encoded."""
    return F.url_decode(
        F.replace(F.col(f"_metadata.{field_name}"), F.lit("+"), F.lit("%2B"))
    )


def read_plug_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read plug files as rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line counts of the preceding splits, so a file never has to be processed by a single task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if all(map(is_parquet, paths)):
        return spark.read.schema(PLUG_LINES_SCHEMA).parquet(*paths)
    # Split boundaries must be identical across scans, even if executors are added or removed in between.
    parallelism = str(spark.sparkContext.defaultParallelism)
    set_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism})
    lines = spark.read.text(paths).select(
        _file_metadata_column("file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    splits = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("scan_no").alias("last"))
        .select(
            "file_name",
            "split",
            (F.sum("lines").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    line_offsets = broadcast_if_small(materialize(splits), _SPLIT_TABLE_LIMIT_BYTES)
    return lines.join(line_offsets, ["file_name", "split"], "left").select(
        "file_name", F.expr("scan_no + shift").alias("line_no"), "line_text"
    )


def stream_plug_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from plug files as they arrive in a directory. ``line_no`` is null for text input."""
    if is_parquet(folder):
        return stream_files(spark, folder, PLUG_LINES_SCHEMA, files_per_batch)
    return stream_files(spark, folder, "value string", files_per_batch, "text").select(
        _file_metadata_column("file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_whole_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read each matching file in a directory as one row of ``file_name`` and ``file_text``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=glob).select(
        _file_metadata_column("file_name").alias("file_name"),
        F.col("value").alias("file_text"),
    )
    # Spark lists zero-byte files but returns no rows for them.
    joined_names = "/".join(
        unquote(path.rpartition("/")[2]) for path in files.inputFiles()
    )
    listed_files = spark.range(1).select(
        F.explode(F.array_remove(F.split(F.lit(joined_names), "/"), "")).alias(
            "file_name"
        )
    )
    scanned_files = spark.read.load(folder, "binaryFile", pathGlobFilter=glob).select(
        _file_metadata_column("file_name")
    )
    empty_files = listed_files.join(
        scanned_files.toDF("file_name"), "file_name", "anti"
    )
    return files.union(empty_files.withColumn("file_text", F.lit("")))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each timing file as one row. A single CSV read would apply the first file's header to all files."""
    if is_parquet(folder):
        return spark.read.schema(RESULT_FILES_SCHEMA).parquet(folder)
    return read_whole_files(spark, folder, "*.csv")


def read_sensor_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read single-line or multiline ``<device_id>.json`` files as ``device_id`` and ``profile``."""
    return read_whole_files(spark, path, "*.json").select(
        F.regexp_replace("file_name", r"\.json\z", "").alias("device_id"),
        F.col("file_text").alias("profile"),
    )
