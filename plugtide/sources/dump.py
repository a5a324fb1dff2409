"""Document database dumps, with one directory of gzipped JSON Lines files per collection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from plugtide.sources.filesystem import Folder, new_staging_name, parse_partition_value
from plugtide.sources.tables import Validator, create_empty_df


class JsonDump:
    """A JSON Lines dump with ``shard`` and ``doc`` columns. Each ``doc`` must be a single line of text."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def read(self) -> DataFrame:
        """Read the documents of all collections."""
        return self._scan(self.path)

    def replace_partitions(
        self, documents: DataFrame, shards: Iterable[str], validator: Validator
    ) -> None:
        """Stage the documents, then swap in each named collection unless ``validator`` raises on the staged data."""
        folder = Folder(self.spark, self.path)
        staging_name = new_staging_name()
        target_shards = set(shards)
        lines = documents.selectExpr("shard AS collection", "doc")
        lines.write.partitionBy("collection").text(
            f"{self.path}/{staging_name}", compression="gzip"
        )
        validator(self._scan(f"{self.path}/{staging_name}"))
        for partition_dir in {*folder.visible(), *folder.visible(staging_name)}:
            if parse_partition_value(partition_dir) in target_shards:
                folder.supersede(partition_dir, f"{staging_name}/{partition_dir}")
        folder.discard_draft(staging_name)

    def _scan(self, path: str) -> DataFrame:
        if not Folder(self.spark, path).visible():
            return create_empty_df(self.spark, "shard string, doc string")
        lines = self.spark.read.schema("value string, collection string").text(path)
        return lines.selectExpr("coalesce(collection, '') AS shard", "value AS doc")
