"""Promotion of schemaless document fields to typed columns.

Each ``with_*`` function is a no-op if its columns already exist. The same analysis can therefore
parse JSON from a raw dump or read only the narrow typed columns from a promoted store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.json_values import (
    JSON_OBJECT_TYPE,
    as_integer,
    as_number,
    as_object,
    as_string,
    get_member,
    extract_numeric_text,
    with_parsed_json,
)
from plugtide.functions.numbers import (
    INTEGER_PATTERN,
    finite_or_null,
    truncate_decimal,
    whole_decimal,
)
from plugtide.functions.times import (
    from_epoch_seconds,
    parse_instant,
    valid_timestamp_or_null,
)
from plugtide.schemas import PLUG, RECORD_COORDINATES

PROMOTED_COLUMNS = (
    "sensor_type string, ts timestamp, value double, "
    "topic string, partition_no bigint, msg_offset bigint, msg_key string, "
    "house_id bigint, household_id bigint, plug_id bigint, property int, plug_value double, "
    "reading_id bigint, epoch_s bigint, device_id string, source string, units string"
)
# All document fields that ``plug_readings_of`` reads.
PLUG_READING_FIELDS = (*PLUG, "property", "value", "id", "timestamp", "source", "ts")


def with_body(documents: DataFrame) -> DataFrame:
    """Add ``body``, the parsed members of ``doc``, or null if ``doc`` is not a JSON object."""
    if "body" in documents.columns:
        return documents
    return with_parsed_json(documents, F.col("doc"), "body", JSON_OBJECT_TYPE)


def with_envelope(documents: DataFrame) -> DataFrame:
    """Add ``sensor_type``, ``ts`` and ``value``, each null unless the field has the expected type."""
    if "ts" in documents.columns:
        return documents
    with_raw_ts = with_body(documents).withColumn(
        "ts", as_string(get_member("body", "ts"))
    )
    return with_raw_ts.withColumns(
        {
            "sensor_type": as_string(get_member("body", "sensorType")),
            "ts": parse_instant(F.col("ts")),
            "value": as_number(get_member("body", "value")),
        }
    )


def with_lineage(documents: DataFrame) -> DataFrame:
    """Add the source Kafka record's topic, partition and offset (all null if any is missing) and its key."""
    if "msg_key" in documents.columns:
        return documents
    lineage = as_object(get_member(as_object(get_member("body", "_meta")), "kafka"))
    kafka_fields = F.struct(
        as_string(get_member("_lineage", "topic")).alias("topic"),
        as_integer(get_member("_lineage", "partition")).alias("partition_no"),
        as_integer(get_member("_lineage", "offset")).alias("msg_offset"),
        as_string(get_member("_lineage", "key")).alias("msg_key"),
    )
    parsed = with_column_evaluated_once(
        with_body(documents).withColumn("_lineage", lineage), "_found", kafka_fields
    )
    is_complete = " AND ".join(
        f"_found.{name} IS NOT NULL" for name in RECORD_COORDINATES
    )
    coordinates = {
        name: F.expr(f"if({is_complete}, _found.{name}, NULL)")
        for name in RECORD_COORDINATES
    }
    return parsed.withColumns(coordinates | {"msg_key": F.col("_found.msg_key")}).drop(
        "_lineage", "_found"
    )


def with_plug_fields(documents: DataFrame) -> DataFrame:
    """Add the plug's ids, ``property`` and ``plug_value``, coerced from numbers, strings or booleans.

    Fractional ids are truncated. A fractional ``property`` becomes null, as it is neither load nor work.
    """
    if "plug_value" in documents.columns:
        return documents
    parsers = dict.fromkeys(PLUG, truncate_decimal) | {"property": whole_decimal}
    integer_columns = {
        f"_{name}": as_integer(get_member("body", name)) for name in parsers
    }
    # Nearly all ids are JSON integers. Only the rest fall back to the more expensive string parsing.
    fallback_columns = {
        name: F.when(F.isnull(f"_{name}"), get_member("body", name)) for name in parsers
    }
    fallback_columns["plug_value"] = get_member("body", "value")
    typed_columns = {
        name: F.coalesce(f"_{name}", parse(F.col(name)))
        for name, parse in parsers.items()
    }
    typed_columns["property"] = typed_columns["property"].try_cast("int")
    typed_columns["plug_value"] = finite_or_null(F.col("plug_value").try_cast("double"))
    return (
        with_body(documents)
        .withColumns(integer_columns)
        .withColumns(
            {name: F.to_json(value) for name, value in fallback_columns.items()}
        )
        .withColumns(
            {name: extract_numeric_text(F.col(name)) for name in fallback_columns}
        )
        .withColumns(typed_columns)
        .drop(*integer_columns)
    )


def with_origin(documents: DataFrame) -> DataFrame:
    """Add the recorder's ``reading_id`` and ``epoch_s``, plus ``device_id``, ``source`` and ``units``."""
    if "epoch_s" in documents.columns:
        return documents

    def parse_int(field: str) -> Column:
        integer_text = F.regexp_substr(
            as_string(get_member("body", field)), F.lit(rf"\A{INTEGER_PATTERN}\z")
        )
        return F.coalesce(
            integer_text.try_cast("bigint"), as_integer(get_member("body", field))
        )

    strings = {
        name: as_string(get_member("body", name))
        for name in ("device_id", "source", "units")
    }
    return with_body(documents).withColumns(
        {"reading_id": parse_int("id"), "epoch_s": parse_int("timestamp")} | strings
    )


def promote(documents: DataFrame) -> DataFrame:
    """Add all the typed columns of a promoted store."""
    return _with_reading_fields(with_lineage(documents)).drop("body")


def _with_reading_fields(documents: DataFrame) -> DataFrame:
    return with_origin(with_plug_fields(with_envelope(documents)))


def stored_coordinates(documents: DataFrame) -> DataFrame:
    """Return the topic, partition and offset of every document that has lineage."""
    return (
        with_lineage(documents)
        .filter("msg_offset IS NOT NULL")
        .select(*RECORD_COORDINATES)
    )


def plug_readings_of(documents: DataFrame) -> DataFrame:
    """Project documents to ``doc_id`` and the plug reading columns. Other sensors have null plug ids."""
    return _with_reading_fields(documents).select(
        "doc_id",
        "shard",
        *PLUG,
        "property",
        F.col("plug_value").alias("value"),
        "reading_id",
        from_epoch_seconds(F.col("epoch_s")).alias("measured_at"),
        "source",
        valid_timestamp_or_null(F.col("ts")).alias("stored_at"),
    )


def extract_plug_documents(documents: DataFrame) -> DataFrame:
    """Return the typed plug fields of documents that contain any plug field, even a JSON null."""
    any_plug_field = F.coalesce(
        *(get_member("body", name) for name in (*PLUG, "property"))
    )
    plug_documents = with_plug_fields(
        with_body(documents).filter(any_plug_field.isNotNull())
    )
    return plug_documents.select(
        "doc_id", "shard", *PLUG, "property", F.col("plug_value").alias("value")
    )


def to_typed_readings(documents: DataFrame) -> DataFrame:
    """Convert each document to a timestamped reading whose ``kind`` is plug, sensor or other.

    Plugs report their own event time, and their ``ts`` is the ingestion time. Otherwise ``ts`` is the event time.
    """

    def all_not_null(*names: str) -> Column:
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))

    is_plug = all_not_null(*PLUG, "property")
    ts = valid_timestamp_or_null(F.col("ts"))
    kind = F.when(is_plug, "plug").when(
        all_not_null("sensor_type", "device_id", "source"), "sensor"
    )
    return _with_reading_fields(documents).select(
        "doc_id",
        "shard",
        kind.otherwise("other").alias("kind"),
        F.when(is_plug, F.col("reading_id")).alias("reading_id"),
        F.when(is_plug, from_epoch_seconds(F.col("epoch_s")))
        .otherwise(ts)
        .alias("measured_at"),
        F.when(is_plug, ts).alias("stored_at"),
        *PLUG,
        "property",
        F.col("plug_value").alias("value"),
        "sensor_type",
        "units",
        "device_id",
        "source",
        "doc",
    )
