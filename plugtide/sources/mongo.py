"""MongoDB source and sink. Requires the MongoDB Spark connector 10.2 or later at runtime."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from plugtide.errors import DataError
from plugtide.operators.shards import union_shards
from plugtide.scratch import materialize
from plugtide.sources.tables import BatchId, Validator, create_empty_df

_STAGING_PREFIX = "_incoming."
_FLATTEN_STAGE = {"$replaceWith": {"$mergeObjects": ["$doc", {"_id": "$doc_id"}]}}
_UPSERT_OPTIONS = {
    "operationType": "replace",
    "ordered": "false",
    "convertJson": "objectOrArrayOnly",
    "writeConcern.w": "majority",
}


def is_mongo_uri(location: str) -> bool:
    """Return whether the location is a MongoDB connection string."""
    return location.startswith(("mongodb://", "mongodb+srv://"))


@dataclass(frozen=True)
class MongoDatabase:
    """A MongoDB database. Uses ``default_name`` if the connection string does not specify one."""

    uri: str = field(repr=False)
    default_name: str = "sensors"

    @property
    def name(self) -> str:
        return urlsplit(self.uri).path.strip("/") or self.default_name

    def options(self, collection: str) -> dict[str, str]:
        """Return the connector options for a collection."""
        return {
            "connection.uri": self.uri,
            "database": self.name,
            "collection": collection,
        }

    def read(
        self, spark: SparkSession, collection: str, schema: str, **options: str
    ) -> DataFrame:
        """Read a collection with an explicit schema to skip the connector's schema inference."""
        return spark.read.load(
            format="mongodb", schema=schema, **self.options(collection), **options
        )

    def write(
        self, rows: DataFrame, collection: str, mode: str = "append", **options: str
    ) -> None:
        """Write the rows to a collection as documents."""
        rows.write.save(
            format="mongodb", mode=mode, **self.options(collection), **options
        )

    def command(self, spark: SparkSession, command: dict) -> dict:
        """Run a database command using the Java client bundled with the connector."""
        client = spark._jvm.com.mongodb.client.MongoClients.create(self.uri)
        try:
            document = spark._jvm.org.bson.Document.parse(json.dumps(command))
            return json.loads(
                client.getDatabase(self.name).runCommand(document).toJson()
            )
        finally:
            client.close()

    def collections(self, spark: SparkSession) -> list[str]:
        """Return the sorted collection names, excluding views and system or staging collections."""
        list_command = {
            "listCollections": 1,
            "nameOnly": True,
            "filter": {"type": "collection"},
        }
        cursor = self.command(spark, list_command)["cursor"]
        if cursor["id"]:
            raise DataError(
                f"Database {self.name} has too many collections to list; name the shards"
            )
        names = (entry["name"] for entry in cursor["firstBatch"])
        return sorted(
            name for name in names if not name.startswith(("system.", _STAGING_PREFIX))
        )


@dataclass(frozen=True)
class MongoStore:
    """A document store with one collection per shard. Documents are stored unwrapped, keyed by ``_id``.

    The connector can only write a fixed set of top-level fields, so each document is first written to a
    staging collection, nested in a single field. The server then unwraps it and writes it to its shard.
    """

    spark: SparkSession
    database: MongoDatabase

    def read(
        self, shards: Sequence[str] | None = None, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Read ``doc_id``, ``shard`` and the JSON ``doc``, optionally limited to ``shards`` and ``fields``."""
        projection = {name: f"${name}" for name in fields} or "$$ROOT"
        pipeline = [
            {"$project": {"doc_id": {"$toString": "$_id"}, "doc": projection}},
            {"$unset": "doc._id"},
        ]
        schema = "doc_id string, doc string"
        options = {"aggregation.pipeline": json.dumps(pipeline)}
        shard_names = (
            self.database.collections(self.spark) if shards is None else shards
        )
        shard_dfs = [
            (name, self.database.read(self.spark, name, schema, **options))
            for name in shard_names
        ]
        return union_shards(
            shard_dfs or [("", create_empty_df(self.spark, schema))]
        ).select("doc_id", "shard", "doc")

    def append(self, documents: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Upsert documents by ID. ``batch`` is unused because IDs and shards are stable across retries."""
        self.replace_partitions(documents, ())
        return documents

    def replace(self, documents: DataFrame) -> DataFrame:
        """Overwrite the entire database with the documents, one collection at a time."""
        documents = materialize(documents)
        self.replace_partitions(documents, self.database.collections(self.spark))
        return documents

    def replace_partitions(
        self,
        documents: DataFrame,
        shards: Iterable[str],
        validator: Validator | None = None,
    ) -> None:
        """Overwrite the given shards and upsert the documents that belong to any others.

        Nothing changes if ``validator`` raises on the staged documents. Each overwritten collection is
        replaced atomically and keeps its indexes.
        """
        run_command = partial(self.database.command, self.spark)
        staging = _STAGING_PREFIX + uuid.uuid4().hex
        replaced = set(shards).intersection(self.database.collections(self.spark))
        id_expr = "sha2(to_json(array(shard, doc_id)), 256) AS _id"
        run_command(
            {
                "createIndexes": staging,
                "indexes": [{"key": {"shard": 1}, "name": "shard"}],
            }
        )
        try:
            self.database.write(
                documents.selectExpr(id_expr, "doc_id", "shard", "doc"),
                staging,
                **_UPSERT_OPTIONS,
            )
            if validator:
                validator(
                    self.database.read(
                        self.spark, staging, "doc_id string, shard string"
                    )
                )
            for shard in sorted(
                replaced.union(
                    run_command({"distinct": staging, "key": "shard"})["values"]
                )
            ):
                merge = {"$merge": {"into": shard, "whenMatched": "replace"}}
                pipeline = [
                    {"$match": {"shard": shard}},
                    _FLATTEN_STAGE,
                    {"$out": shard} if shard in replaced else merge,
                ]
                run_command(
                    {
                        "aggregate": staging,
                        "pipeline": pipeline,
                        "cursor": {},
                        "writeConcern": {"w": "majority"},
                    }
                )
        finally:
            run_command({"drop": staging})
