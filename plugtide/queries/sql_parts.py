"""SQL fragments shared by the DuckDB queries in this package."""

PLUG_KEY = "house_id, household_id, plug_id"
DEFAULT_SHARDS = "(SELECT 'readings_shard' || n AS shard FROM range(1, 6) t(n))"

IDENTIFIED_READINGS = """(
    SELECT * FROM plug_readings
    WHERE house_id IS NOT NULL AND household_id IS NOT NULL AND plug_id IS NOT NULL)"""
VALID_READINGS = f"(SELECT * FROM {IDENTIFIED_READINGS} WHERE value IS NOT NULL AND property IN (0, 1))"
FINITE_READINGS = f"(SELECT * FROM {VALID_READINGS} WHERE isfinite(value))"
TIMESTAMPED_READINGS = (
    f"(SELECT * FROM {FINITE_READINGS} WHERE measured_at IS NOT NULL)"
)

# Avoid `isnan`: DuckDB evaluates it from Parquet statistics, which exclude NaN.
NOT_NAN_FILTER = "FILTER (isfinite(value) OR isinf(value))"
WORK_RANGE = f"""if(max(value) {NOT_NAN_FILTER} > min(value) {NOT_NAN_FILTER},
    max(value) {NOT_NAN_FILTER} - min(value) {NOT_NAN_FILTER}, 0)"""

HOURLY_LOAD = f"""(
    SELECT house_id, hour_start, sum(load_w) AS load_w, count(*) AS plugs,
           sum(readings)::BIGINT AS readings
    FROM (SELECT {PLUG_KEY}, date_trunc('hour', measured_at) AS hour_start, avg(value) AS load_w,
                 count(*) AS readings
          FROM {TIMESTAMPED_READINGS} WHERE property = 1 GROUP BY ALL)
    GROUP BY ALL)"""

SENSOR_EVENT_TIME = "if(regexp_matches(ts, 'T[0-9:.]+(Z|[+-][0-9:]+)$'), try_cast(ts AS TIMESTAMPTZ), NULL)"
TIMESTAMPED_SENSOR_READINGS = f"""(
    SELECT * FROM (SELECT *, {SENSOR_EVENT_TIME} AS measured_at FROM sensor_readings)
    WHERE measured_at IS NOT NULL)"""
SENSOR_VALUES = f"(SELECT * FROM {TIMESTAMPED_SENSOR_READINGS} WHERE sensor_type IS NOT NULL AND isfinite(value))"


def json_string(document: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or NULL for any other type."""
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', ({document} ->> '$.{path}'), NULL)"


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the JSON number at ``path``, or NULL for any other type."""
    is_number = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({document} ->> '$.{path}' AS DOUBLE), NULL)"


def coerce_json_number(document: str, path: str) -> str:
    """Return SQL that casts the JSON number, numeric string or boolean at ``path`` to DOUBLE."""
    text = f"({document} ->> '$.{path}')"
    return f"""CASE WHEN json_type({document}, '$.{path}') = 'BOOLEAN' THEN ({text} = 'true')::DOUBLE
                    WHEN regexp_full_match({text}, '[-+.eE0-9]+') THEN try_cast({text} AS DOUBLE) END"""


def percentiles_of(column: str) -> str:
    """Return SQL that computes the p50, p90, p95 and p99 of ``column``."""
    return ", ".join(
        f"quantile_cont({column}, {p / 100}) AS p{p}" for p in (50, 90, 95, 99)
    )


PARSED_DOCUMENTS = "(SELECT *, try_cast(doc AS JSON) AS body FROM stored_documents)"
LINEAGE = f"""(
    SELECT doc_id, body ->> '$._meta.kafka.topic' AS topic,
           try_cast(body ->> '$._meta.kafka.partition' AS BIGINT) AS partition_no,
           try_cast(body ->> '$._meta.kafka.offset' AS BIGINT) AS msg_offset
    FROM {PARSED_DOCUMENTS}
    WHERE json_type(body, '$._meta.kafka.topic') = 'VARCHAR'
      AND json_type(body, '$._meta.kafka.partition') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$._meta.kafka.offset') IN ('BIGINT', 'UBIGINT'))"""
