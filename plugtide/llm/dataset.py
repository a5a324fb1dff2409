"""Read a corpus dataset: a directory with the Parquet tables documents, benchmark, pages and conversations."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.session import SKEW_JOIN_DEFAULTS, set_defaults
from plugtide.sources.dataset import table_path

# Spark's default batch sizes assume short rows. Reduce them so a task holds only a few megabytes of documents.
LONG_TEXT_DEFAULTS = SKEW_JOIN_DEFAULTS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def prepare_for_long_texts(spark: SparkSession) -> None:
    """Apply the Spark defaults for long texts without overriding cluster or caller settings."""
    set_defaults(spark, LONG_TEXT_DEFAULTS)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session for long texts and read a full table from the dataset."""
    prepare_for_long_texts(spark)
    return spark.read.parquet(table_path(data_dir, table))
