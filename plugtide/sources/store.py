"""The sharded document store."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugtide.functions.text import split_names
from plugtide.operators.promotion import (
    PLUG_READING_FIELDS,
    PROMOTED_COLUMNS,
    plug_readings_of,
    promote,
)
from plugtide.operators.shards import select_shards
from plugtide.schemas import DOCUMENTS_SCHEMA, PLUG_READINGS_SCHEMA
from plugtide.session import JSON_DEFAULTS, set_defaults
from plugtide.sources.mongo import MongoDatabase, MongoStore, is_mongo_uri
from plugtide.sources.tables import VersionedTable


class DocumentStore(VersionedTable):
    """Schemaless documents stored as ``doc_id``, ``shard`` and the JSON ``doc``, partitioned by shard.

    A *promoted* store also keeps frequently read fields as typed columns, which avoids JSON parsing and
    enables predicate pushdown. This setting is fixed by the first write to the store.
    """

    def __init__(self, spark: SparkSession, path: str, promoted: bool = True):
        schema = (
            f"{DOCUMENTS_SCHEMA}, {PROMOTED_COLUMNS}" if promoted else DOCUMENTS_SCHEMA
        )
        super().__init__(spark, path, schema, partition_by="shard")

    def _conform(self, df: DataFrame, schema: StructType) -> DataFrame:
        has_all_columns = set(schema.names) <= set(df.columns)
        return super()._conform(df if has_all_columns else promote(df), schema)

    def _scan(
        self, schema: StructType, base_path: str, subdirs: Sequence[str]
    ) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        return super()._scan(schema, base_path, subdirs).fillna({"shard": ""})


Store = DocumentStore | MongoStore


def open_store(spark: SparkSession, location: str, promoted: bool = True) -> Store:
    """Open the store at a path or ``mongodb://host/database`` URI and apply the JSON session defaults."""
    set_defaults(spark, JSON_DEFAULTS)
    if is_mongo_uri(location):
        return MongoStore(spark, MongoDatabase(location))
    return DocumentStore(spark, location, promoted)


def open_store_like(documents: DataFrame, location: str) -> Store:
    """Open a store. A new file-based store is promoted only if ``documents`` has promoted columns."""
    return open_store(
        documents.sparkSession, location, promoted="plug_value" in documents.columns
    )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents from a store (see ``open_store``) or from a plain Parquet dump of one."""
    store = open_store(spark, location)
    if is_mongo_uri(location) or store.exists():
        return store.read()
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(location)


def read_shards(
    spark: SparkSession, location: str, shards: str | Iterable[str]
) -> DataFrame:
    """Read plug readings from the given shards of a MongoDB database, document store or Parquet table.

    A shard that is listed twice is read twice.
    """
    shard_names = split_names(shards)
    store = open_store(spark, location)
    if is_mongo_uri(location):
        return plug_readings_of(store.read(shard_names, PLUG_READING_FIELDS))
    if store.exists():
        return plug_readings_of(select_shards(store.read(), shard_names))
    return select_shards(
        spark.read.schema(PLUG_READINGS_SCHEMA).parquet(location), shard_names
    )
