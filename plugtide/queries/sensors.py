"""Queries on environment and machine sensors: specifications, publish rates and readings."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.models import levels
from plugtide.operators import sensor_series, sensor_specs, sketches
from plugtide.plans import training
from plugtide.queries import sql_parts as sql
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table


def resolve_sensor_profiles(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each device's profile entries, with missing fields filled from the preset catalog."""
    configs = read_table(spark, data_dir, "publisher_configs")
    presets = read_table(spark, data_dir, "sensor_presets")
    return sensor_specs.resolve_profiles(configs, presets, strict)


def check_readings_against_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sensor reading against its expected range and units, and flag violations."""
    return sensor_specs.check_readings(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "publisher_configs"),
        read_table(spark, data_dir, "sensor_presets"),
    )


def publisher_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and configured publish rates for each device and sensor type."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return sensor_series.compare_publish_rates(
        readings, read_table(spark, data_dir, "publisher_configs")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical values for each sensor."""
    return sensor_series.find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def load_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's hourly plug load with its sensor readings."""
    plug_readings = read_table(spark, data_dir, "plug_readings")
    return sensor_series.correlate_load_with_sensors(
        plug_readings, read_table(spark, data_dir, "sensor_readings")
    )


def approx_sensor_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each sensor type's empirical CDF with 100 points."""
    return sketches.sensor_ecdf(read_table(spark, data_dir, "sensor_readings"))


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor type's baseline level and range, removing outliers by sigma clipping."""
    return levels.compute_sigma_clipped_baselines(
        read_table(spark, data_dir, "sensor_readings")
    )


def learn_sensor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sensor type classifier and return predictions for the held-out and unlabelled readings."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return training.train_sensor_classifier(
        readings, new_scratch_path(spark, "sensor-types")
    )


_ENTRIES_SQL = f"""(
    SELECT device_id, rate_multiplier, entry_no::INT AS entry_no,
           {sql.json_string("entry", "name")} AS sensor_type,
           coalesce({sql.json_number("entry", "hz")}, 1) AS hz,
           try_cast(coalesce(trunc({sql.json_number("entry", "burst")}), 1) AS INT) AS burst,
           coalesce({sql.coerce_json_number("entry", "hz")}, 1) AS loose_hz,
           coalesce(trunc({sql.coerce_json_number("entry", "burst")}), 1) AS loose_burst,
           {sql.json_number("entry", "lo")} AS lo, {sql.json_number("entry", "hi")} AS hi,
           {sql.json_string("entry", "units")} AS units
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS entry_no
          FROM (SELECT *, json_extract(try_cast(profile AS JSON), '$.sensors[*]') AS entries
                FROM publisher_configs))
    WHERE sensor_type IS NOT NULL)"""

_LAST_ENTRIES_SQL = f"""(
    SELECT * FROM {_ENTRIES_SQL}
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY device_id, sensor_type))"""

RESOLVE_SENSOR_PROFILES_SQL = f"""
SELECT device_id, entry_no, sensor_type, hz, burst, coalesce(e.lo, p.lo) AS lo,
       coalesce(e.hi, p.hi) AS hi, coalesce(e.units, p.units) AS units,
       CASE WHEN p.lo IS NOT NULL THEN 'preset'
            WHEN e.lo + e.hi IS NOT NULL AND e.units IS NOT NULL THEN 'custom'
            ELSE 'error' END AS status
FROM {_ENTRIES_SQL} e LEFT JOIN sensor_presets p USING (sensor_type)"""

CHECK_READINGS_AGAINST_SPECS_SQL = f"""
SELECT * EXCLUDE (units),
       CASE WHEN lo IS NULL OR hi IS NULL OR expected_units IS NULL THEN 'no_spec'
            WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
            WHEN value < lo THEN 'low' WHEN value > hi THEN 'high'
            WHEN units IS DISTINCT FROM expected_units THEN 'wrong_units' ELSE 'ok' END AS verdict
FROM (SELECT device_id, sensor_type, ts, value, coalesce(e.lo, p.lo) AS lo,
             coalesce(e.hi, p.hi) AS hi, coalesce(e.units, p.units) AS expected_units, r.units
      FROM sensor_readings r
      LEFT JOIN {_LAST_ENTRIES_SQL} e USING (device_id, sensor_type)
      LEFT JOIN sensor_presets p USING (sensor_type))"""

PUBLISHER_RATE_CHECK_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(measured_at) - lag(epoch_us(measured_at))
              OVER (PARTITION BY device_id, sensor_type ORDER BY measured_at) AS gap_us
    FROM (SELECT DISTINCT device_id, sensor_type, measured_at FROM {sql.TIMESTAMPED_SENSOR_READINGS})
    QUALIFY gap_us <= 600e6)
SELECT *, observed_per_s / expected_per_s AS ratio
FROM (SELECT device_id, sensor_type,
             greatest(0.001, loose_hz * greatest(0.001, coalesce(rate_multiplier, 1)))
                 * greatest(1, loose_burst) AS expected_per_s,
             count(gap_us) AS intervals, count(gap_us) / (sum(gap_us) / 1e6) AS observed_per_s
      FROM {_LAST_ENTRIES_SQL} LEFT JOIN gaps USING (device_id, sensor_type) GROUP BY ALL)"""

STUCK_SENSOR_RUNS_SQL = f"""
SELECT device_id, sensor_type, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS readings, value
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, sensor_type ORDER BY measured_at)
              - row_number() OVER (PARTITION BY device_id, sensor_type, value ORDER BY measured_at)
                AS run
      FROM (SELECT device_id, sensor_type, measured_at, max(value) AS value
            FROM {sql.SENSOR_VALUES} GROUP BY ALL))
GROUP BY device_id, sensor_type, value, run HAVING count(*) >= 5"""

LOAD_SENSOR_CORRELATION_SQL = f"""
SELECT source, sensor_type, count(*) AS hours,
       if(count(*) >= 3 AND count(DISTINCT round(load_w, 6)) > 1
          AND count(DISTINCT round(level, 6)) > 1, corr(load_w, level), NULL) AS correlation
FROM (SELECT source, date_trunc('hour', measured_at) AS hour_start, avg(value) AS load_w
      FROM plug_readings WHERE property = 1 AND isfinite(value) GROUP BY ALL)
JOIN (SELECT source, date_trunc('hour', measured_at) AS hour_start, sensor_type, avg(value) AS level
      FROM {sql.SENSOR_VALUES} GROUP BY ALL) USING (source, hour_start)
GROUP BY source, sensor_type"""
