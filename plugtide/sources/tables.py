"""Parquet tables with atomic, idempotent writes.

A plain ``mode("overwrite")`` deletes before it writes, and a plain append duplicates rows on retry.
These tables write to a hidden staging directory first. A small commit file then records the renames
that archive replaced data and publish new data. If a job fails before the commit, the table is
unchanged; if it fails after, the next write completes the renames. The visible directories therefore
form a regular partitioned table that never exposes stale or uncommitted rows. Concurrent writers are
not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plugtide.operators.skew import broadcast_if_small
from plugtide.scratch import cached
from plugtide.sources.filesystem import (
    SUPERSEDED_DIR,
    Folder,
    new_staging_name,
    parse_partition_value,
)

VERSION_COLUMN = "table_version"
PARTITION_COLUMN = "part"
NUM_KEY_BUCKETS = 16

Validator = Callable[[DataFrame], object]


class BatchId(NamedTuple):
    """Idempotency key for a write that may be retried. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass
class _Commit:
    schema: dict | None = None
    partition_by: str | None = None
    last_batch_of_writer: dict[str, int] = field(default_factory=dict)
    draft: str = ""
    added: Sequence[str] = ()
    replaced: Sequence[str] = ()

    def holds(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batch_of_writer.get(batch.writer, -1) >= batch.number
        )


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the schema. Unlike ``createDataFrame``, this starts no Python workers."""
    null_struct = F.lit(None).cast(to_struct_type(schema)).alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


class VersionedTable:
    """A table that supports appends, full overwrites and partition overwrites.

    ``schema`` and ``partition_by`` apply only to a new table; an existing table keeps its own. A write may
    include extra audit columns, which are stored and returned by that write but omitted from later reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = "",
        partition_by: str | None = None,
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._new_schema = schema
        self._partition_by = partition_by
        self._folder = Folder(spark, self.path)
        self._version = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit().schema is not None

    def writers(self) -> list[str]:
        """Return the sorted IDs of the writers that have committed a batch."""
        return sorted(self._last_commit().last_batch_of_writer)

    def read(
        self, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read the partitions whose string value passes the filter. Files in pruned partitions are not listed."""
        commit = self._last_commit()
        to_archive, to_publish = self._pending(commit)

        def scan(base_path: str, subdirs: Iterable[str]) -> DataFrame:
            return self._scan(
                self._schema(commit),
                base_path,
                [d for d in subdirs if partition_filter(parse_partition_value(d))],
            )

        df = scan(self.path, set(self._folder.visible()) - set(to_archive))
        return (
            df.union(scan(f"{self.path}/{commit.draft}", to_publish))
            if to_publish
            else df
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append ``df`` and return the written rows, or an empty DataFrame if the batch is already committed."""
        return self._write(df, batch)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Overwrite the table and return the written rows. ``df`` may be derived from the table itself."""
        return self._write(df, batch, lambda _: True)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[str],
        validator: Validator | None = None,
    ) -> None:
        """Truncate the given partitions and append ``df``. Abort if ``validator`` raises on the staged rows."""
        self._write(df, None, set(partitions).__contains__, validator)

    def _write(
        self,
        df: DataFrame,
        batch: BatchId | None,
        should_replace: Callable | None = None,
        validator: Validator | None = None,
    ) -> DataFrame:
        last_commit = self._last_commit()
        if last_commit.holds(batch):
            self._complete(last_commit)
            return create_empty_df(self.spark, df.schema)
        if not last_commit.schema and self._folder.visible():
            raise ValueError(
                f"{self.path} holds other data, which would mix with a table written there"
            )
        schema = self._schema(last_commit)
        partition_by = last_commit.partition_by or self._partition_by
        df = self._conform(df, schema)
        staging_dir = new_staging_name()
        version = self._version + 1
        partition_cols = (
            [partition_by, VERSION_COLUMN] if partition_by else [VERSION_COLUMN]
        )
        df.withColumn(VERSION_COLUMN, F.lit(version)).write.parquet(
            f"{self.path}/{staging_dir}", partitionBy=partition_cols
        )
        added = [
            f"{name}/{VERSION_COLUMN}={version}" if partition_by else name
            for name in self._folder.visible(staging_dir)
        ]
        if validator:
            validator(self._scan(df.schema, f"{self.path}/{staging_dir}", added))

        self._complete(last_commit)
        replaced = (
            [
                name
                for name in self._folder.visible()
                if should_replace(parse_partition_value(name))
            ]
            if should_replace
            else []
        )
        if added or replaced or not last_commit.schema:
            last_batches = last_commit.last_batch_of_writer | dict(
                [batch] if batch else []
            )
            commit = _Commit(
                schema.jsonValue(),
                partition_by,
                last_batches,
                staging_dir,
                added,
                replaced,
            )
            self._folder.publish_text(f"_commits/{version}", json.dumps(asdict(commit)))
            self._complete(self._last_commit())
        self._folder.discard_draft(staging_dir)
        return self._scan(df.schema, self.path, added)

    def _pending(self, commit: _Commit) -> tuple[list[str], list[str]]:
        """Return the directories that the latest commit has yet to archive and those it has yet to publish."""
        if self._folder.has(f"_commits/{self._version}.done"):
            return [], []
        to_archive = [
            d
            for d in commit.replaced
            if not self._folder.has(f"{SUPERSEDED_DIR}/{self._version}/{d}")
        ]
        return to_archive, [
            name for name in commit.added if self._folder.has(f"{commit.draft}/{name}")
        ]

    def _complete(self, commit: _Commit) -> None:
        to_archive, to_publish = self._pending(commit)
        for name in to_archive:
            self._folder.move(name, f"{SUPERSEDED_DIR}/{self._version}/{name}")
        for name in to_publish:
            self._folder.move(f"{commit.draft}/{name}", name)
        if commit.replaced:
            self._folder.touch(f"_commits/{self._version}.done")

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search from the last known version, avoiding a directory listing."""
        step = 1
        while step:
            found = self._folder.has(f"_commits/{self._version + step}")
            self._version, step = (
                (self._version + step, step * 2)
                if found
                else (self._version, step // 2)
            )
        return _Commit(
            **json.loads(
                self._folder.read_text(f"_commits/{self._version}")
                if self._version
                else "{}"
            )
        )

    def _schema(self, commit: _Commit) -> StructType:
        return (
            StructType.fromJson(commit.schema)
            if commit.schema
            else to_struct_type(self._new_schema)
        )

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Cast columns to the types in the table schema, leaving extra columns unchanged."""
        return df.withColumns({f.name: df[f.name].cast(f.dataType) for f in schema})

    def _scan(
        self, schema: StructType, base_path: str, subdirs: Sequence[str]
    ) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in subdirs)).select(
            *schema.names
        )


class KeyedTable(VersionedTable):
    """A table with one row per key. Upserts rewrite only the affected partitions.

    ``part`` is the partition expression, such as a date. It defaults to ``key_bucket`` over all key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        super().__init__(
            spark,
            path,
            StructType(list(to_struct_type(schema))).add(PARTITION_COLUMN, "string"),
            PARTITION_COLUMN,
        )
        self._keys = list(keys)
        self._part = (key_bucket(*keys) if part is None else part).cast("string")

    def read(
        self, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        return super().read(partition_filter).drop(PARTITION_COLUMN)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        removed: DataFrame | None = None,
    ) -> set[str]:
        """Delete ``removed`` and upsert ``df``, whose keys must be unique. Return the affected partitions."""
        with cached(df):
            changes = df if removed is None else df.unionByName(removed)
            affected_partitions = {
                part for (part,) in changes.select(self._part).distinct().collect()
            }
            if affected_partitions and self.exists():
                changed_keys = broadcast_if_small(changes.select(self._keys))
                df = (
                    self.read(affected_partitions.__contains__)
                    .join(changed_keys, self._keys, "anti")
                    .unionByName(df)
                )
            if affected_partitions:
                self._write(
                    df.withColumn(PARTITION_COLUMN, self._part),
                    batch,
                    affected_partitions.__contains__,
                )
        return affected_partitions


def key_bucket(*keys: str) -> Column:
    """Return a hash bucket expression for partitioning tables whose keys have no time component."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_BUCKETS))


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open an existing table using the schema and partitioning from its latest commit."""
    table = VersionedTable(spark, path)
    if not table.exists():
        raise FileNotFoundError(f"No table has been committed at {path}")
    return table
