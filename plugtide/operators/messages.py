"""Encode readings as keyed JSON messages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.numbers import finite_or_null
from plugtide.operators.plug_lines import PLUG_FILE_FIELDS
from plugtide.operators.readings import filter_not_null
from plugtide.operators.skew import lookup_join
from plugtide.schemas import PLUG

SHARED_TOPIC = "sensors"
TOPIC_MODES = ("shared", "per-sensor")
KEY_STRATEGIES = ("sensor", "device", "random")


@dataclass(frozen=True)
class PublisherConfig:
    """Target topic, publishing device and source site for replayed plug readings."""

    topic: str = SHARED_TOPIC
    device_id: str = "gateway-1"
    source: str = "replay"


@dataclass(frozen=True)
class RoutingConfig:
    """Job-level topic and key settings for sensor readings, used when a device has no override."""

    shared_topic: str = SHARED_TOPIC
    topic_mode: str = "shared"
    key_strategy: str = "sensor"

    def __post_init__(self):
        if (
            self.topic_mode not in TOPIC_MODES
            or self.key_strategy not in KEY_STRATEGIES
        ):
            raise ValueError(
                f"The topic mode must be in {TOPIC_MODES}, the key strategy in {KEY_STRATEGIES}"
            )


def _json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def with_provenance(readings: DataFrame, device_id: str, source: str) -> DataFrame:
    """Add the publishing device's ``device_id`` and ``source`` site to each reading."""
    return readings.withColumns(
        {"device_id": F.lit(device_id), "source": F.lit(source)}
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Serialize messages for the broker as ``topic`` plus a binary ``key`` and ``value``."""
    return messages.selectExpr(
        "topic", "binary(msg_key) AS key", "binary(payload) AS value"
    )


def build_plug_messages(
    readings: DataFrame, publisher: PublisherConfig = PublisherConfig()
) -> DataFrame:
    """Build messages keyed by ``house-household-plug``, so each plug's readings go to the same partition."""
    messages = with_provenance(readings, publisher.device_id, publisher.source).select(
        F.lit(publisher.topic).alias("topic"),
        F.concat_ws("-", *PLUG).alias("msg_key"),
        _json_object(*PLUG_FILE_FIELDS, "device_id", "source").alias("payload"),
    )
    return encode_messages(messages)


def decode_plug_messages(records: DataFrame) -> DataFrame:
    """Decode published plug records to text and extract the main payload fields."""
    payload_schema = "id string, timestamp string, value double, property bigint"
    return (
        records.selectExpr(
            "topic", "string(msg_key) AS msg_key", "string(msg_value) AS payload"
        )
        .withColumn("reading", F.from_json("payload", payload_schema))
        .selectExpr(
            "topic",
            "msg_key",
            "reading.id AS id_text",
            "reading.timestamp AS timestamp_text",
            "reading.value",
            "reading.property",
            "payload",
        )
    )


def route_sensor_readings(
    readings: DataFrame,
    device_configs: DataFrame | None = None,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Build the topic, key and payload of each reading with a sensor type, using device settings or job defaults.

    A ``random`` key is a hash of the payload, so it is evenly distributed but stable across retries.
    """
    typed_readings = filter_not_null(readings, "sensor_type")
    mode = F.lit(routing.topic_mode)
    strategy = F.lit(routing.key_strategy)
    if device_configs is not None:
        overrides = device_configs.select("device_id", "topic_mode", "key_strategy")
        typed_readings = lookup_join(typed_readings, overrides, ["device_id"], "left")
        mode = F.when(
            F.col("topic_mode").isin(*TOPIC_MODES), F.col("topic_mode")
        ).otherwise(mode)
        strategy = F.when(
            F.col("key_strategy").isin(*KEY_STRATEGIES), F.col("key_strategy")
        ).otherwise(strategy)
    key_expr = """CASE key_strategy WHEN 'device' THEN device_id
                               WHEN 'random' THEN left(md5(payload), 8)
                               ELSE sensor_type END AS msg_key"""
    sensor_type = F.col("sensor_type")
    fields = [
        sensor_type.alias("sensorType"),
        "value",
        "units",
        "ts",
        "device_id",
        "source",
    ]
    return (
        typed_readings.withColumn("value", finite_or_null(F.col("value")))
        .withColumns(
            {
                "topic": F.when(mode == "per-sensor", sensor_type).otherwise(
                    routing.shared_topic
                ),
                "key_strategy": strategy,
                "payload": _json_object(*fields),
            }
        )
        .selectExpr(
            "topic",
            "key_strategy",
            key_expr,
            "device_id",
            "sensor_type",
            "ts",
            "value",
            "payload",
        )
    )
