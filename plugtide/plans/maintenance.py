"""Jobs that copy, upsert, reshard, deduplicate, backfill and export document stores.

File-based stores are updated in a single commit, and databases one collection at a time. An
interrupted job therefore loses no data, and reruns are idempotent.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.errors import DataError
from plugtide.functions.text import matches_glob
from plugtide.operators import replication, shards
from plugtide.operators.normalize import summarize_partition_ingest
from plugtide.operators.skew import broadcast_if_small
from plugtide.schemas import TOPIC_PARTITION
from plugtide.scratch import Scratch, materialize
from plugtide.sources.dump import JsonDump
from plugtide.sources.mongo import is_mongo_uri
from plugtide.sources.results import overwrite
from plugtide.sources.store import Store, open_store, read_documents, open_store_like
from plugtide.streaming.ingest import IngestSink

log = logging.getLogger(__name__)

SHARD_GLOB = f"{shards.SHARD_PREFIX}*"
DROPPED_BEFORE_COPY = (shards.UNSHARDED, *shards.DEFAULT_SHARDS)


def restore_dump(spark: SparkSession, dump: str, target: str) -> Store:
    """Overwrite the store at ``target`` with the documents from a dump or another store."""
    documents = read_documents(spark, dump)
    store = open_store_like(documents, target)
    store.replace(documents)
    return store


def copy_shards(
    spark: SparkSession,
    source: str,
    target: str,
    pattern: str = SHARD_GLOB,
    drop: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite target shards with the source shards matching the glob, and return the target.

    Shards in ``drop`` are truncated even if nothing replaces them. It defaults to ``DROPPED_BEFORE_COPY``
    for the default pattern, and is empty for any other. If a copied shard's row count differs from
    the source when read back, the job fails before modifying the target.
    """
    if drop is None:
        drop = DROPPED_BEFORE_COPY if pattern == SHARD_GLOB else ()
    documents = read_documents(spark, source).filter(
        matches_glob(F.col("shard"), pattern)
    )
    if not (matched_shards := _collect_shard_names(documents)):
        log.warning("No shard of the source matches %s", pattern)
    store = open_store_like(documents, target)
    store.replace_partitions(
        documents, [*drop, *matched_shards], partial(verify_copy, documents)
    )
    return store.read()


def _collect_shard_names(df: DataFrame, column: str = "shard") -> list[str]:
    return [shard for (shard,) in df.select(column).distinct().collect()]


def verify_copy(source: DataFrame, target: DataFrame) -> None:
    """Raise ``DataError`` unless source and target have the same shards and per-shard document counts."""
    mismatches = (
        shards.reconcile_shards(source, target, expected=())
        .filter("status != 'ok'")
        .collect()
    )
    if mismatches:
        details = (
            f"{row.shard} is {row.status} ({row.target_count} of {row.source_count})"
            for row in mismatches
        )
        raise DataError(f"The copy is incomplete: {'; '.join(sorted(details))}")


def upsert_replica(
    spark: SparkSession, source: str, target: str, pattern: str = SHARD_GLOB
) -> DataFrame:
    """Upsert the matching source shards by ``doc_id``, and return the target with an ``action`` column.

    Documents are compared by hash. Missing documents are appended, and only shards that contain
    a stale or misplaced document are rewritten.
    """
    documents = read_documents(spark, source).filter(
        matches_glob(F.col("shard"), pattern)
    )
    store = open_store_like(documents, target)
    existing = store.read()
    differences = materialize(replication.diff_documents(documents, existing))
    changes = differences.filter("difference != 'extra'")
    if not changes.isEmpty():
        stale_shards = _collect_shard_names(
            changes.filter("difference != 'missing'"), "target_shard"
        )
        ids = broadcast_if_small(changes.select("doc_id"))
        common_cols = [name for name in existing.columns if name in documents.columns]
        retained = (
            existing.filter(F.col("shard").isin(stale_shards))
            .join(ids, "doc_id", "anti")
            .select(common_cols)
        )
        store.replace_partitions(
            retained.union(documents.join(ids, "doc_id", "semi").select(common_cols)),
            stale_shards,
        )
    action = "CASE difference WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'kept' ELSE 'updated' END"
    actions = broadcast_if_small(
        differences.select("doc_id", F.expr(action).alias("action"))
    )
    return store.read().join(actions, "doc_id", "left").fillna({"action": "unchanged"})


def reshard(
    spark: SparkSession, source: str, target: str, target_shards: Sequence[str]
) -> DataFrame:
    """Redistribute all documents across ``target_shards``, and return them with an ``old_shard`` column.

    Only file-based stores can be resharded in place.
    """
    if is_mongo_uri(target) and target == source:
        raise DataError(
            "A database changes one collection at a time, so reshard it into another one"
        )
    documents = read_documents(spark, source).withColumn("old_shard", F.col("shard"))
    return open_store_like(documents, target).replace(
        shards.assign_shard(documents, target_shards)
    )


def deduplicate(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Keep only the first delivery of each record, and return those rows with a ``copies`` count.

    The target may be the source store itself.
    """
    documents = read_documents(spark, source)
    return open_store_like(documents, target).replace(
        replication.deduplicate_deliveries(documents)
    )


def export_store(
    spark: SparkSession, source: str, target: str, quarantine_path: str
) -> DataFrame:
    """Export each shard as a collection of flat documents to a database or a dump directory.

    Other target collections are left unchanged. Documents that are not JSON objects are written to
    ``quarantine_path``. The job fails before modifying the target unless the exported and quarantined
    counts add up to the source count for every collection. Returns the target's contents.
    """
    documents = read_documents(spark, source).select("doc_id", "shard", "doc")
    sink = (
        open_store(spark, target) if is_mongo_uri(target) else JsonDump(spark, target)
    )
    with Scratch(spark) as scratch:
        flattened = scratch.materialize(replication.to_export_documents(documents))
        overwrite(
            spark,
            flattened.filter("NOT is_object").drop("is_object").write.format("parquet"),
            quarantine_path,
        )
        quarantined = (
            spark.read.schema(documents.schema).parquet(quarantine_path).select("shard")
        )

        def verify_export(exported: DataFrame) -> None:
            verify_copy(documents, exported.select("shard").union(quarantined))

        sink.replace_partitions(
            flattened.filter("is_object"),
            _collect_shard_names(flattened),
            verify_export,
        )
    return sink.read()


def backfill(records: DataFrame, sink: IngestSink) -> DataFrame:
    """Ingest broker records missing from the store, and return per-partition counts by outcome."""
    missing = materialize(replication.find_missing_records(records, sink.store.read()))
    sink.write(missing)
    return (
        records.groupBy(*TOPIC_PARTITION)
        .agg(F.count("*").alias("records"))
        .join(summarize_partition_ingest(missing), list(TOPIC_PARTITION), "left")
        .fillna(0, ["stored", "rejected"])
        .selectExpr(
            *TOPIC_PARTITION,
            "records - stored - rejected AS already_stored",
            "rejected",
            "stored AS added",
        )
    )
