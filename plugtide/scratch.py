"""Storage for intermediate results that tolerates executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plugtide.session import overridden

# Upstream shuffle files are no longer needed once a table is written. Without eager cleanup, they
# would fill the executors' disks until the plan is garbage-collected.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/plugtide/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: str | None = None, path: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default under the checkpoint directory, and read it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """A temporary directory for intermediate tables, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path under the temporary directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as a table that is deleted when the ``with`` block exits."""
        return materialize(rows, partition_by, self.new_path())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        scratch_dir = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``rows`` for multiple writes. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
