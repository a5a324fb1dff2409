"""Explicit schemas for the telemetry tables, so that reads skip schema inference."""

# Composite key: all three ids are needed to identify a plug.
PLUG = ("house_id", "household_id", "plug_id")
SENSOR_KEY = ("device_id", "sensor_type")
TOPIC_PARTITION = ("topic", "partition_no")
RECORD_COORDINATES = (*TOPIC_PARTITION, "msg_offset")

# Values of a plug reading's `property`: instantaneous load in W, or cumulative work in Wh.
LOAD = 1
WORK = 0

PLUG_READINGS_SCHEMA = (
    "reading_id bigint, measured_at timestamp, value double, property int, plug_id bigint, "
    "household_id bigint, house_id bigint, source string, shard string, stored_at timestamp"
)
PLUG_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
BROKER_MESSAGES_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "arrived_at timestamp"
)
REJECTED_RECORDS_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, reason string, "
    "msg_key binary, msg_value binary, arrived_at timestamp"
)
OFFSET_COMMITS_SCHEMA = "group_id string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
INGEST_REQUESTS_SCHEMA = (
    "request_id bigint, route string, body string, received_at timestamp"
)
DOCUMENTS_SCHEMA = "doc_id string, shard string, doc string"
SENSOR_READINGS_SCHEMA = "device_id string, sensor_type string, value double, units string, ts string, source string"
SENSOR_PRESETS_SCHEMA = "sensor_type string, lo double, hi double, units string"
PUBLISHER_CONFIGS_SCHEMA = (
    "device_id string, source string, topic_mode string, key_strategy string, "
    "rate_multiplier double, profile string"
)
RESULT_FILES_SCHEMA = "file_name string, file_text string"

DATASET_TABLES = {
    "plug_readings": PLUG_READINGS_SCHEMA,
    "plug_lines": PLUG_LINES_SCHEMA,
    "broker_messages": BROKER_MESSAGES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "ingest_requests": INGEST_REQUESTS_SCHEMA,
    "stored_documents": DOCUMENTS_SCHEMA,
    "replica_documents": DOCUMENTS_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "sensor_presets": SENSOR_PRESETS_SCHEMA,
    "publisher_configs": PUBLISHER_CONFIGS_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
}
