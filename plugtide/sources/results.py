"""Write result tables and reports as plain directories that any tool can read."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plugtide.sources.filesystem import Folder, new_staging_name
from plugtide.sources.mongo import MongoDatabase, is_mongo_uri

WRITE_MODES = ("append", "overwrite")


def write_result(
    df: DataFrame, location: str, table: str, mode: str = "append"
) -> DataFrame:
    """Write a result table to a Parquet directory or a MongoDB database and return the updated table."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    spark = df.sparkSession
    if is_mongo_uri(location):
        database = MongoDatabase(location, default_name="analytics")
        database.write(df, table, mode)
        return database.read(spark, table, df.schema.toDDL())
    path = f"{location.rstrip('/')}/{table}"
    if mode == "append":
        df.write.parquet(path, mode)
    else:
        overwrite(spark, df.write.format("parquet"), path)
    return spark.read.schema(df.schema).parquet(path)


def write_report(summary: DataFrame, path: str, order_by: str) -> None:
    """Write a pre-aggregated table as a single sorted CSV file with a header."""
    writer = summary.repartition(1).sortWithinPartitions(order_by).write
    overwrite(summary.sparkSession, writer.format("csv").option("header", True), path)


def overwrite(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite ``path`` by writing to a sibling staging directory and swapping it in.

    Unlike Spark's overwrite mode, a failed write leaves the previous output intact. A successful write
    moves the previous output to the sibling ``_superseded`` directory.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    staging_dir = new_staging_name()
    writer.save(parent + separator + staging_dir)
    Folder(spark, parent + separator or ".").supersede(name, staging_dir)
