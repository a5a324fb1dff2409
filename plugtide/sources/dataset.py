"""Readers for a dataset: a directory with one Parquet file or subdirectory per telemetry table."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.schemas import DATASET_TABLES
from plugtide.session import JSON_DEFAULTS, set_defaults
from plugtide.sources.filesystem import Folder

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Apply the JSON parsing defaults to the session and read a table with its declared schema."""
    set_defaults(spark, JSON_DEFAULTS)
    return spark.read.schema(DATASET_TABLES[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    return stream_files(
        spark, table_path(data_dir, table), DATASET_TABLES[table], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory, a glob or a single file as a stream of bounded micro-batches.

    Unless ``files_per_batch`` is set, each micro-batch reads about 256 MB per core, so that a large backlog
    is committed incrementally.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    # By default Spark skips files a week older than the newest, and copied recordings keep their old modification time.
    reader = reader.option("maxFileAge", "36500d")
    if Folder(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)
