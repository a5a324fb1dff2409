"""Inspect the document store: latest documents, previews and schema profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.json_values import as_number, as_string, json_type, get_member
from plugtide.operators.promotion import with_body
from plugtide.scratch import materialize

DEFAULT_LATEST_LIMIT = 5
MAX_LATEST_LIMIT = 100

# Preview fields in display order, and the maximum preview length in characters.
PREVIEW_FIELDS = ("sensorType", "value", "values", "raw", "device_id", "source")
PREVIEW_WIDTH = 240


def latest(documents: DataFrame, n: int = DEFAULT_LATEST_LIMIT) -> DataFrame:
    """Return the latest ``n`` documents by arrival time (not ``ts``), newest first; ``n`` is clamped to 1..100.

    The top-N query reads only ids. The documents are then fetched with an id filter, which lets the
    scan skip all but the newest files.
    """
    top_rows = (
        documents.select("doc_id")
        .orderBy(F.desc("doc_id"))
        .take(min(max(n, 1), MAX_LATEST_LIMIT))
    )
    ids = [doc_id for (doc_id,) in top_rows]
    rank = F.array_position(F.lit(ids).cast("array<string>"), F.col("doc_id")).cast(
        "int"
    )
    latest_docs = documents.filter(
        (F.col("doc_id") >= min(ids, default="")) & F.col("doc_id").isin(ids)
    )
    ranked_docs = with_body(
        latest_docs.orderBy(F.desc("doc_id")).limit(len(ids))
    ).select(
        rank.alias("rank"),
        "doc_id",
        as_string(get_member("body", "ts")).alias("ts"),
        as_string(get_member("body", "sensorType")).alias("sensor_type"),
        as_number(get_member("body", "value")).alias("value"),
    )
    return ranked_docs.orderBy("rank")


def with_source(documents: DataFrame) -> DataFrame:
    """Extract ``source`` as a column, keeping only the documents where it is a string."""
    source = as_string(get_member("body", "source")).alias("source")
    return (
        with_body(documents)
        .select("shard", source, "doc_id", "doc")
        .filter("source IS NOT NULL")
    )


def get_latest_for_source(documents: DataFrame, source: str, n: int = 1) -> DataFrame:
    """Return the latest ``n`` full documents for the given source."""
    source_docs = with_source(documents).filter(F.col("source") == source)
    return source_docs.orderBy(F.desc("doc_id")).limit(n)


def get_latest_per_source(documents: DataFrame) -> DataFrame:
    """Return the latest full document for each shard and source."""
    return (
        with_source(documents)
        .groupBy("shard", "source")
        .agg(F.max("doc_id").alias("doc_id"), F.max_by("doc", "doc_id").alias("doc"))
    )


def build_previews(documents: DataFrame, width: int = PREVIEW_WIDTH) -> DataFrame:
    """Return the names of each document's preview fields and their JSON, truncated to ``width`` characters."""
    fields = {name: get_member("body", name) for name in PREVIEW_FIELDS}
    names = F.concat_ws(
        ",", *(F.when(value.isNotNull(), name) for name, value in fields.items())
    )
    preview_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    preview = F.substring(
        F.to_json(preview_struct, {"ignoreNullFields": "true"}), 1, width
    )
    return with_body(documents).select(
        "doc_id", names.alias("fields"), preview.alias("preview")
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count documents by top-level field and JSON type.

    The total counts each document once, at its first field, to avoid parsing the documents twice.
    """
    fields = F.posexplode_outer("body").alias("position", "field", "content")
    counts = materialize(
        with_body(documents)
        .filter("body IS NOT NULL")
        .select("doc_id", fields)
        .groupBy("field", json_type("content").alias("json_type"))
        .agg(
            F.count("*").alias("documents"),
            F.max("doc_id").alias("newest_doc_id"),
            F.expr("count_if(coalesce(position, 0) = 0)").alias("opened"),
        )
    )
    share = F.col("documents") / counts.select(F.sum("opened")).scalar()
    return counts.filter("field IS NOT NULL").select(
        "field", "json_type", "documents", share.alias("share"), "newest_doc_id"
    )
