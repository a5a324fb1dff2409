"""Document store inspection and maintenance queries. Jobs that modify a store run on a working copy."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.functions.json_values import as_string, get_member
from plugtide.operators import inspection, promotion, replication, shards
from plugtide.plans import maintenance
from plugtide.plans.readings import write_reading_tables
from plugtide.queries import sql_parts as sql
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table, table_path


def latest_documents(
    spark: SparkSession, data_dir: str, n: int = inspection.DEFAULT_LATEST_LIMIT
) -> DataFrame:
    """Return the latest ``n`` documents across the shards."""
    documents = shards.select_shards(read_table(spark, data_dir, "stored_documents"))
    return inspection.latest(documents, n)


def latest_matching_document(
    spark: SparkSession,
    data_dir: str,
    shard: str = "readings_shard1",
    source: str = "depot-north",
) -> DataFrame:
    """Return the latest full document for ``source`` in ``shard``, to inspect its contents."""
    documents = shards.select_shards(
        read_table(spark, data_dir, "stored_documents"), [shard]
    )
    return inspection.get_latest_for_source(documents, source)


def latest_document_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full document for each shard and source."""
    return inspection.get_latest_per_source(
        read_table(spark, data_dir, "stored_documents")
    )


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short preview of each stored document for auditing."""
    return inspection.build_previews(read_table(spark, data_dir, "stored_documents"))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schemaless store's fields by name, JSON type and frequency."""
    return inspection.profile_fields(read_table(spark, data_dir, "stored_documents"))


def type_plug_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plug fields of schemaless JSON documents into typed columns."""
    return promotion.extract_plug_documents(
        read_table(spark, data_dir, "stored_documents")
    )


def shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's document count and share of the total."""
    return shards.shard_distribution(
        _read_sharded_table(spark, data_dir, "stored_documents")
    )


def reconcile_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each replica shard exists and has the same document count as its source."""
    source_df = _read_sharded_table(spark, data_dir, "stored_documents")
    return shards.reconcile_shards(
        source_df, _read_sharded_table(spark, data_dir, "replica_documents")
    )


def diff_replica_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document-level differences between the replica and its source."""
    source_df = _read_sharded_table(spark, data_dir, "stored_documents")
    return replication.diff_documents(
        source_df, _read_sharded_table(spark, data_dir, "replica_documents")
    )


def copy_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the replica's shards with the store's, verify the copy and return the replica."""
    source_path = table_path(data_dir, "stored_documents")
    target_path = _writable_replica(spark, data_dir)
    return maintenance.copy_shards(spark, source_path, target_path).select(
        "shard", "doc_id", "doc"
    )


def upsert_replica_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store's documents into the replica by id, keeping replica-only documents."""
    source_path = table_path(data_dir, "stored_documents")
    target_path = _writable_replica(spark, data_dir)
    return maintenance.upsert_replica(spark, source_path, target_path)


def reshard_documents(spark: SparkSession, data_dir: str, count: int = 8) -> DataFrame:
    """Redistribute all documents evenly across ``count`` shards."""
    source_path = table_path(data_dir, "stored_documents")
    target_path = new_scratch_path(spark, "store")
    resharded_df = maintenance.reshard(
        spark, source_path, target_path, shards.shard_names(count=count)
    )
    return resharded_df.selectExpr("doc_id", "old_shard", "shard AS new_shard", "doc")


def deduplicate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate documents caused by delivery retries."""
    source_path = table_path(data_dir, "stored_documents")
    target_path = new_scratch_path(spark, "store")
    return maintenance.deduplicate(spark, source_path, target_path)


def store_to_reading_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store's plug and sensor readings to the analytics tables and return one row per document."""
    return write_reading_tables(
        spark,
        table_path(data_dir, "stored_documents"),
        new_scratch_path(spark, "readings"),
    )


def export_store_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to a database dump of flattened documents and return them with their lookup fields.

    ``plugtide export`` runs the same job with a database as its target.
    """
    source_path = table_path(data_dir, "stored_documents")
    export_dir = new_scratch_path(spark, "export")
    exported_df = maintenance.export_store(
        spark, source_path, f"{export_dir}/dump", f"{export_dir}/set_aside"
    )
    return promotion.with_body(
        exported_df.withColumnRenamed("shard", "collection")
    ).select(
        as_string(get_member("body", "_id")).alias("doc_id"),
        "collection",
        as_string(get_member("body", "sensorType")).alias("sensor_type"),
        as_string(get_member("body", "source")).alias("source"),
        "doc",
    )


def _read_sharded_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return shards.filter_by_shard_prefix(read_table(spark, data_dir, table))


def _writable_replica(spark: SparkSession, data_dir: str) -> str:
    dump_path = table_path(data_dir, "replica_documents")
    return maintenance.restore_dump(
        spark, dump_path, new_scratch_path(spark, "replica")
    ).path


_SOURCE_SQL = (
    "(SELECT * FROM stored_documents WHERE starts_with(shard, 'readings_shard'))"
)
_TARGET_SQL = (
    "(SELECT * FROM replica_documents WHERE starts_with(shard, 'readings_shard'))"
)

LATEST_DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY doc_id DESC)::INT AS rank, doc_id,
       {sql.json_string("body", "ts")} AS ts, {sql.json_string("body", "sensorType")} AS sensor_type,
       {sql.json_number("body", "value")} AS value
FROM {sql.PARSED_DOCUMENTS} WHERE shard IN {sql.DEFAULT_SHARDS} QUALIFY rank <= 5"""

LATEST_DOCUMENT_PER_SOURCE_SQL = f"""
SELECT shard, {sql.json_string("body", "source")} AS source, doc_id, doc
FROM {sql.PARSED_DOCUMENTS} WHERE source IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY shard, source)"""

LATEST_MATCHING_DOCUMENT_SQL = f"""
SELECT * FROM ({LATEST_DOCUMENT_PER_SOURCE_SQL})
WHERE shard = 'readings_shard1' AND source = 'depot-north'"""

DOCUMENT_FIELD_PROFILE_SQL = f"""
WITH objects AS (SELECT * FROM {sql.PARSED_DOCUMENTS} WHERE json_type(body) = 'OBJECT')
SELECT member.key AS field,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS documents, count(*) / (SELECT count(*) FROM objects) AS share,
       max(doc_id) AS newest_doc_id
FROM objects, json_each(body) member GROUP BY 1, 2"""

SHARD_COUNTS_SQL = f"""
SELECT shard, count(doc_id) AS documents, documents / nullif(sum(documents) OVER (), 0) AS share
FROM {_SOURCE_SQL} FULL JOIN {sql.DEFAULT_SHARDS} USING (shard) GROUP BY shard"""

RECONCILE_SHARDS_SQL = f"""
SELECT *, CASE WHEN target_count = 0 THEN 'missing' WHEN source_count = 0 THEN 'unexpected'
               WHEN target_count < source_count THEN 'short'
               WHEN target_count > source_count THEN 'excess' ELSE 'ok' END AS status
FROM (SELECT shard, count(*) FILTER (side = 'source') AS source_count,
             count(*) FILTER (side = 'target') AS target_count
      FROM (SELECT shard, 'source' AS side FROM {_SOURCE_SQL}
            UNION ALL SELECT shard, 'target' FROM {_TARGET_SQL}
            UNION ALL SELECT shard, 'expected' FROM {sql.DEFAULT_SHARDS})
      GROUP BY shard)"""

DIFF_REPLICA_DOCUMENTS_SQL = f"""
SELECT doc_id,
       CASE WHEN t.doc IS NULL THEN 'missing' WHEN s.doc IS NULL THEN 'extra'
            WHEN s.doc != t.doc THEN 'changed' WHEN s.shard != t.shard THEN 'moved' END AS difference,
       s.shard AS source_shard, t.shard AS target_shard
FROM {_SOURCE_SQL} s FULL JOIN {_TARGET_SQL} t USING (doc_id) WHERE difference IS NOT NULL"""

COPY_SHARDS_SQL = f"""
SELECT shard, doc_id, doc FROM {_SOURCE_SQL}
UNION ALL
SELECT shard, doc_id, doc FROM replica_documents
WHERE shard != 'readings' AND shard NOT IN {sql.DEFAULT_SHARDS}
  AND shard NOT IN (SELECT shard FROM {_SOURCE_SQL})"""

UPSERT_REPLICA_DOCUMENTS_SQL = f"""
SELECT doc_id, coalesce(s.shard, t.shard) AS shard, coalesce(s.doc, t.doc) AS doc,
       CASE WHEN t.doc IS NULL THEN 'inserted' WHEN s.doc IS NULL THEN 'kept'
            WHEN s.doc = t.doc AND s.shard = t.shard THEN 'unchanged' ELSE 'updated' END AS action
FROM {_SOURCE_SQL} s FULL JOIN replica_documents t USING (doc_id)"""

DEDUPLICATE_STORE_SQL = f"""
SELECT doc_id, shard, doc, if(topic IS NULL, 1, count(*) OVER record) AS copies
FROM stored_documents LEFT JOIN {sql.LINEAGE} USING (doc_id)
WINDOW record AS (PARTITION BY topic, partition_no, msg_offset)
QUALIFY topic IS NULL OR doc_id = min(doc_id) OVER record"""
