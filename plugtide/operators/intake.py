"""Prepare broker records and HTTP requests for storage: apply defaults, then assign an id and a shard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.json_values import (
    JSON_OBJECT_TYPE,
    JSON_OBJECT_ARRAY_TYPE,
    set_default_member,
    json_type,
    get_member,
    build_object,
    escape_literals,
    to_unescaped_json,
    with_parsed_json,
)
from plugtide.functions.text import lower_ascii
from plugtide.functions.times import format_instant
from plugtide.operators.normalize import normalize_records, with_default
from plugtide.operators.promotion import promote
from plugtide.operators.shards import DEFAULT_SHARDS, assign_shard
from plugtide.schemas import RECORD_COORDINATES

SINGLE_ROUTE = "/update_data"
BULK_ROUTE = "/bulk_update"
UNKNOWN_SENSOR = "unknown"


def apply_defaults(documents: DataFrame, arrival_col: str) -> DataFrame:
    """Add default ``ts`` and ``sensorType`` values to ``body`` where those keys are absent."""
    sensor_type = F.coalesce(
        get_member("body", "sensor_type"), F.lit(UNKNOWN_SENSOR).cast("variant")
    )
    timestamped = documents.withColumn(
        "body", set_default_member("body", "ts", format_instant(arrival_col))
    )
    return timestamped.withColumn(
        "body", set_default_member("body", "sensorType", sensor_type)
    )


def build_document_id(arrival_col: str, key_cols: Sequence[str]) -> Column:
    """Build a string id that sorts by arrival time and is unique as long as ``key_cols`` are.

    Like a MongoDB ObjectId, it starts with the epoch seconds as eight hex digits, so that new and
    migrated documents sort together. The microseconds follow, shifted to be unsigned. The id is
    deterministic, so it is stable across retries.
    """
    seconds = F.expr(f"least(greatest(unix_seconds({arrival_col}), 0), {2**32 - 1})")
    micros = F.unix_micros(arrival_col).bitwiseXOR(F.lit(-(2**63)))
    time_prefix = lower_ascii(
        F.concat(F.lpad(F.hex(seconds), 8, "0"), F.lpad(F.hex(micros), 16, "0"))
    )
    *leading_cols, sequence_col = key_cols
    return F.concat_ws("/", time_prefix, *leading_cols, F.lpad(sequence_col, 20, "0"))


def to_store_rows(
    documents: DataFrame,
    arrival_col: str,
    key_cols: Sequence[str],
    shards: Sequence[str],
) -> DataFrame:
    """Convert each finalized ``doc`` to a store row with an id, a shard and promoted columns."""
    docs_with_id = documents.withColumn(
        "doc_id", build_document_id(arrival_col, key_cols)
    ).drop(arrival_col)
    return promote(assign_shard(docs_with_id, shards))


def records_to_documents(
    records: DataFrame, shards: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Return one store row per accepted broker record. A missing ``ts`` defaults to the arrival time."""
    timestamped = with_default(
        normalize_records(records), "ts", format_instant("arrived_at")
    )
    documents = timestamped.selectExpr(
        *RECORD_COORDINATES, "key_text AS msg_key", "arrived_at", "body", "doc"
    )
    return to_store_rows(documents, "arrived_at", RECORD_COORDINATES, shards)


def _request_items_to_documents(
    items: DataFrame, key_cols: Sequence[str], shards: Sequence[str]
) -> DataFrame:
    documents = apply_defaults(items, "received_at").withColumn(
        "doc", to_unescaped_json("body")
    )
    return to_store_rows(documents.drop("body"), "received_at", key_cols, shards)


def _parse_requests(requests: DataFrame, route: str) -> DataFrame:
    """Parse a route's request bodies into an escaped ``payload``; values of the wrong type become null."""
    payload_schema = JSON_OBJECT_ARRAY_TYPE if route == BULK_ROUTE else JSON_OBJECT_TYPE
    return with_parsed_json(
        requests.filter(F.col("route") == route),
        escape_literals("body"),
        "payload",
        payload_schema,
    )


def single_requests_to_documents(
    requests: DataFrame, shards: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Return one store row per single-document request. A non-object body is treated as ``{}``."""
    body = F.coalesce("payload", build_object({})).alias("body")
    documents = _parse_requests(requests, SINGLE_ROUTE).select(
        "request_id", "received_at", body
    )
    return _request_items_to_documents(documents, ["request_id"], shards)


def bulk_requests_to_documents(
    requests: DataFrame, shards: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Return one store row per object in a bulk request's array. See ``find_rejected_content`` for the rest."""
    documents = (
        _parse_requests(requests, BULK_ROUTE)
        .select(
            "request_id",
            "received_at",
            F.posexplode("payload").alias("item_no", "body"),
        )
        .filter("body IS NOT NULL")
    )
    return _request_items_to_documents(documents, ["request_id", "item_no"], shards)


def bulk_receipts(requests: DataFrame) -> DataFrame:
    """Build the response to each bulk request: the inserted document count, or an error status."""
    return _parse_requests(requests, BULK_ROUTE).selectExpr(
        "request_id",
        "if(payload IS NULL, 'error', 'ok') AS status",
        "if(payload IS NULL, 400, 200) AS http_status",
        "bigint(array_size(array_compact(payload))) AS inserted",
    )


def find_rejected_content(requests: DataFrame) -> DataFrame:
    """Return every request body and bulk item whose content is not stored, with its request id and ``reason``.

    Bodies are parsed exactly as on the write path, so valid JSON that exceeds the parser's depth or
    size limits is also returned, in full, as ``malformed``.
    """
    route, body = F.col("route"), F.col("body")
    expected_type = F.when(route == SINGLE_ROUTE, "object").when(
        route == BULK_ROUTE, "array"
    )
    reason = (
        F.when(expected_type.isNull(), F.when(body != "", "wrong_route"))
        .when(body.isNull() | (body == ""), "empty")
        .when(F.isnull("payload"), "malformed")
        .when(json_type("payload") != expected_type, "wrong_type")
    )
    items = F.when(
        route == BULK_ROUTE, F.try_variant_get("payload", "$", "array<variant>")
    )
    item_type = F.coalesce(json_type("item"), F.lit("null"))
    return (
        with_parsed_json(requests, escape_literals("body"), "payload")
        .select(
            "request_id", "route", "body", reason.alias("reason"), items.alias("items")
        )
        .withColumn("body", F.when(F.isnotnull("reason"), body))
        .select(
            "request_id",
            "route",
            "reason",
            "body",
            F.posexplode_outer("items").alias("item_no", "item"),
        )
        .filter(
            F.isnotnull("reason") | (F.isnotnull("item_no") & (item_type != "object"))
        )
        .select(
            "request_id",
            "item_no",
            "route",
            F.coalesce("reason", F.lit("item_not_object")).alias("reason"),
            "body",
            F.when(
                F.isnull("reason"), F.coalesce(to_unescaped_json("item"), F.lit("null"))
            ).alias("item_json"),
        )
    )
