"""Normalize broker records with arbitrary payloads into documents.

All steps are row-wise, so they support both batch and streaming. ``doc`` holds the document's JSON text
and preserves the payload as it was sent. ``body`` holds its parsed members, excluding the lineage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.json_values import (
    append_member,
    as_object,
    as_string,
    set_default_member,
    json_type,
    get_member,
    set_members,
    parse_escaped_members,
    to_unescaped_json,
    with_parsed_json,
    deduplicate_keys,
)
from plugtide.functions.text import decode_utf8, strip_to_null
from plugtide.schemas import RECORD_COORDINATES, TOPIC_PARTITION

# Payload fields that may hold the sensor type, in order of precedence.
SENSOR_TYPE_FIELDS = ["sensorType", "sensor_type", "type", "name", "sensor"]


def with_decoded_text(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``, decoded as UTF-8 without failing on invalid bytes."""
    return records.withColumns(
        {
            "key_text": decode_utf8(F.col("msg_key")),
            "value_text": decode_utf8(F.col("msg_value")),
        }
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Add the decoded key and value, the parsed ``payload`` if it is JSON, and its ``fields`` if it is an object."""
    parsed = with_parsed_json(
        with_decoded_text(records), F.col("value_text"), "payload"
    )
    return with_column_evaluated_once(parsed, "fields", as_object("payload"))


def _sensor_type_candidates() -> Column:
    """Return an array of sensor type candidates from the type fields, key and topic; invalid ones are null."""
    field_values = F.transform(
        F.lit(SENSOR_TYPE_FIELDS), lambda name: as_string(get_member("fields", name))
    )
    stripped = F.transform(
        F.array_append(field_values, F.col("key_text")), strip_to_null
    )
    return F.array_append(stripped, F.col("topic"))


def infer_sensor_type(decoded: DataFrame) -> DataFrame:
    """Add a normalized ``sensor_type`` and its ``origin``: a payload field, the key or the topic."""
    origins = F.lit([*SENSOR_TYPE_FIELDS, "key", "topic"])
    return (
        decoded.withColumn("_offers", _sensor_type_candidates())
        .withColumn("sensor_type", F.array_compact("_offers")[0])
        .withColumn(
            "origin", origins[F.expr("array_position(_offers, sensor_type) - 1")]
        )
        .drop("_offers")
    )


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason``, which is null unless a non-object ``_meta`` or ``_meta.kafka`` prevents attaching lineage."""
    meta = get_member("fields", "_meta")
    members_by_reason = {
        "meta_not_object": meta,
        "lineage_not_object": get_member(as_object(meta), "kafka"),
    }
    reasons = (
        F.when(json_type(member) != "object", reason)
        for reason, member in members_by_reason.items()
    )
    return decoded.withColumn("reason", F.coalesce(*reasons))


def wrap_payload(decoded: DataFrame) -> DataFrame:
    """Add ``doc`` and ``body``, wrapping any non-object payload under the key given by ``shape``.

    An existing ``sensorType`` is preserved regardless of its value. Otherwise a string ``sensor_type``
    is copied unchanged or, failing that, the type is inferred. JSON ``null`` is kept as ``raw`` text.
    """
    payload_type = json_type("payload")
    shape = (
        F.when(F.isnotnull("fields"), "object")
        .when(payload_type == "array", "values")
        .when(payload_type.isin("number", "boolean") | F.isnull("value_text"), "value")
        .otherwise("raw")
    )
    raw_text = F.when(
        F.expr("shape = 'raw'"), F.coalesce(as_string("payload"), "value_text")
    )
    wrapped = F.expr("map(shape, coalesce(CAST(raw_text AS variant), payload))")
    payload_text = deduplicate_keys(
        F.col("value_text"), F.col("payload"), F.col("fields")
    )
    doc = (
        F.when(F.expr("shape = 'object'"), F.col("payload_text"))
        .when(
            F.expr("payload_text != 'null'"),
            F.expr("""'{"' || shape || '":' || payload_text || '}'"""),
        )
        .otherwise(F.to_json("body"))
    )
    declared_type = as_string(get_member("fields", "sensor_type"))
    return (
        decoded.withColumns(
            {
                "shape": shape,
                "payload_text": F.when(F.isnotnull("payload"), payload_text),
            }
        )
        .withColumn("raw_text", raw_text)
        .withColumn("body", F.coalesce("fields", wrapped))
        .withColumn("doc", doc)
        .transform(
            with_default,
            "sensorType",
            F.coalesce(declared_type, F.array_compact(_sensor_type_candidates())[0]),
        )
    )


def with_default(documents: DataFrame, key: str, value: Column) -> DataFrame:
    """Add a member to ``doc`` and ``body`` where its key is absent. The value must not be null."""
    default = F.col("_default")
    doc = F.when(default.isNull(), F.col("doc")).otherwise(
        append_member(F.col("doc"), key, default)
    )
    return (
        documents.withColumn(
            "_default", F.when(~F.map_contains_key("body", key), value)
        )
        .withColumns({"doc": doc, "body": set_default_member("body", key, default)})
        .drop("_default")
    )


def attach_lineage(documents: DataFrame) -> DataFrame:
    """Write the record's topic, partition, offset and key into ``_meta.kafka``, preserving other entries."""
    lineage = {
        "topic": F.col("topic"),
        "partition": F.col("partition_no"),
        "offset": F.col("msg_offset"),
        "key": F.col("key_text"),
    }
    lineage_struct = F.struct(*(value.alias(key) for key, value in lineage.items()))
    appended = append_member(
        F.col("doc"), "_meta", F.struct(lineage_struct.alias("kafka"))
    )
    # Few payloads already contain `_meta`, so only those are reparsed and merged.
    has_meta = F.map_contains_key("body", "_meta")
    temp_cols = {
        "_old": parse_escaped_members("doc"),
        "_new": parse_escaped_members(F.to_json(lineage_struct)),
    }
    old_meta = as_object(get_member("_old", "_meta"))
    new_lineage = {key: get_member("_new", key) for key in lineage}
    kafka = F.to_variant_object(
        set_members(as_object(get_member(old_meta, "kafka")), new_lineage)
    )
    meta = F.to_variant_object(set_members(old_meta, {"kafka": kafka}))
    merged = to_unescaped_json(set_members(F.col("_old"), {"_meta": meta}))
    return (
        documents.withColumns(
            {name: F.when(has_meta, members) for name, members in temp_cols.items()}
        )
        .withColumn("doc", F.when(has_meta, merged).otherwise(appended))
        .drop(*temp_cols)
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Filter out rejected records and add the normalized ``doc`` and ``body``."""
    accepted = (
        with_reject_reason(decode_records(records))
        .filter("reason IS NULL")
        .drop("reason")
    )
    return attach_lineage(wrap_payload(accepted))


def find_rejects(records: DataFrame) -> DataFrame:
    """Return the rejected records with their reason and original bytes.

    To keep this second pass cheap, only values that may contain a ``_meta`` key, literal or escaped, are parsed.
    """
    text = F.col("msg_value").cast("string")
    candidates = records.filter(text.contains("_meta") | text.rlike(r"\\u00[5-7]"))
    return (
        with_reject_reason(decode_records(candidates))
        .filter("reason IS NOT NULL")
        .select(*RECORD_COORDINATES, "reason", "msg_key", "msg_value", "arrived_at")
    )


def summarize_partition_ingest(records: DataFrame) -> DataFrame:
    """Return the ``stored`` and ``rejected`` record counts and the next offset for each topic partition."""
    rejects = find_rejects(records).select(*RECORD_COORDINATES, "reason")
    return (
        records.select(*RECORD_COORDINATES)
        .unionByName(rejects, allowMissingColumns=True)
        .groupBy(*TOPIC_PARTITION)
        .agg(
            (F.count_if(F.isnull("reason")) - F.count("reason")).alias("stored"),
            F.count("reason").alias("rejected"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
    )


def normalized_documents(records: DataFrame) -> DataFrame:
    """Return each accepted record's document as JSON text, with its lineage and normalization metadata."""
    return normalize_records(records).select(
        *RECORD_COORDINATES,
        "key_text",
        "shape",
        as_string(get_member("body", "sensorType")).alias("sensor_type"),
        "raw_text",
        "doc",
    )
