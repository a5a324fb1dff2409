"""Reconciliation, deduplication and export of document sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.json_values import (
    append_member,
    parse_escaped_members,
    to_unescaped_json,
    deduplicate_keys,
)
from plugtide.operators.promotion import stored_coordinates, with_body, with_lineage
from plugtide.operators.skew import lookup_join
from plugtide.schemas import RECORD_COORDINATES
from plugtide.scratch import materialize


def diff_documents(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ids of documents that are missing, extra, changed or in a different shard in the replica.

    Only a SHA-256 digest of each document's text is shuffled.
    """

    def hash_documents(documents: DataFrame, prefix: str) -> DataFrame:
        digest = F.unhex(F.sha2("doc", 256)).alias(f"{prefix}_digest")
        return documents.select(
            "doc_id", F.col("shard").alias(f"{prefix}_shard"), digest
        )

    difference = """CASE WHEN target_shard IS NULL THEN 'missing'
                         WHEN source_shard IS NULL THEN 'extra'
                         WHEN source_digest != target_digest THEN 'changed'
                         WHEN source_shard != target_shard THEN 'moved' END AS difference"""
    return (
        hash_documents(source, "source")
        .join(hash_documents(target, "target"), "doc_id", "full")
        .selectExpr("doc_id", difference, "source_shard", "target_shard")
        .filter("difference IS NOT NULL")
    )


def deduplicate_deliveries(documents: DataFrame) -> DataFrame:
    """Keep the earliest document for each broker record, with its delivery count as ``copies``.

    Documents without lineage are all kept. Duplicates are detected from topic, partition and offset
    alone, so document text is shuffled only if there are too many duplicated records to broadcast.
    """
    lineage_df = with_lineage(documents)
    deliveries = lineage_df.filter("msg_offset IS NOT NULL").groupBy(
        *RECORD_COORDINATES
    )
    delivery_counts = deliveries.agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("copies")
    )
    return (
        lookup_join(
            lineage_df,
            materialize(delivery_counts.filter("copies > 1")),
            RECORD_COORDINATES,
            "left",
        )
        .filter("earliest IS NULL OR earliest = doc_id")
        .select(*documents.columns, F.coalesce("copies", F.lit(1)).alias("copies"))
    )


def to_export_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``shard``, ``is_object`` and ``doc`` for export.

    JSON objects are formatted on a single line, with ``_id`` set to the document id.
    """
    doc, body = F.col("doc"), F.col("body")
    without_id = to_unescaped_json(
        F.map_filter(parse_escaped_members(doc), lambda key, _: key != "_id")
    )
    payload = F.when(F.map_contains_key(body, "_id"), without_id).otherwise(
        deduplicate_keys(doc, body, body)
    )
    json_line = F.regexp_replace(
        append_member(F.col("own"), "_id", F.col("doc_id")), r"[\r\n]", " "
    )
    return (
        with_body(documents)
        .withColumn("own", F.when(body.isNotNull(), payload))
        .select(
            "doc_id",
            "shard",
            body.isNotNull().alias("is_object"),
            F.coalesce(json_line, doc).alias("doc"),
        )
    )


def find_missing_records(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the broker records that are not referenced by any document's lineage."""
    return records.join(
        stored_coordinates(documents).distinct(), list(RECORD_COORDINATES), "anti"
    )
