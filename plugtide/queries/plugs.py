"""Per-plug time series and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.models import levels
from plugtide.operators import plug_quality, plug_series, sketches
from plugtide.plans import training
from plugtide.queries import sql_parts as sql
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table
from plugtide.sources.results import write_result


def daily_energy_with_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy per house from time-ordered counter readings, correcting for resets."""
    return plug_series.daily_energy_with_resets(
        read_table(spark, data_dir, "plug_readings")
    )


def time_weighted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plug's time-weighted mean load and the corresponding energy consumption."""
    return plug_series.time_weighted_load(read_table(spark, data_dir, "plug_readings"))


def plug_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: long gaps between a plug's readings, and plugs that stopped reporting."""
    return plug_series.find_reporting_gaps(read_table(spark, data_dir, "plug_readings"))


def plug_usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each plug's appliance was switched on."""
    return plug_series.find_usage_sessions(read_table(spark, data_dir, "plug_readings"))


def resample_plug_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each plug's load to 15-minute intervals."""
    return plug_series.resample_load(read_table(spark, data_dir, "plug_readings"))


def attach_counter_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each load reading to its plug's last known counter value."""
    return plug_series.attach_counter_to_load(
        read_table(spark, data_dir, "plug_readings")
    )


def plug_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored plug readings and duplicates by shard and validation result."""
    return plug_quality.summarize_data_quality(
        read_table(spark, data_dir, "plug_readings")
    )


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency percentiles for plug readings per publishing site."""
    return plug_quality.ingest_delays(read_table(spark, data_dir, "plug_readings"))


def approx_active_plugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store compact daily sketches and use them to estimate active plug and house counts."""
    daily_sketches = sketches.daily_activity(
        read_table(spark, data_dir, "plug_readings")
    )
    stored_sketches = write_result(
        daily_sketches, new_scratch_path(spark, "activity"), "daily_activity"
    )
    return sketches.activity_by_day(stored_sketches)


def plug_power_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plug's standby load, running load and duty cycle."""
    return levels.estimate_power_states(read_table(spark, data_dir, "plug_readings"))


def cluster_plug_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plugs by daily load shape."""
    readings = read_table(spark, data_dir, "plug_readings")
    return training.cluster_plugs(readings, new_scratch_path(spark, "load-shapes"))


def detect_abnormal_plug_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (plug, day) pairs by deviation from the plug's baseline."""
    return training.rank_abnormal_days(read_table(spark, data_dir, "plug_readings"))


_SERIES_SQL = f"""(
    SELECT *, lag(value) OVER series AS previous_value, lag(measured_at) OVER series AS previous_at,
           lead(measured_at) OVER series AS next_at
    FROM (SELECT {sql.PLUG_KEY}, property, measured_at, max(value) AS value
          FROM {sql.TIMESTAMPED_READINGS} GROUP BY ALL)
    WINDOW series AS (PARTITION BY {sql.PLUG_KEY}, property ORDER BY measured_at))"""

DAILY_ENERGY_WITH_RESETS_SQL = f"""
SELECT house_id, measured_at::DATE AS day,
       sum(if(value >= previous_value, value - previous_value, greatest(value, 0))) AS energy_wh,
       count(*) FILTER (value < previous_value) AS resets,
       count(DISTINCT (household_id, plug_id)) AS plugs
FROM {_SERIES_SQL} WHERE property = 0 AND previous_at IS NOT NULL GROUP BY ALL"""

TIME_WEIGHTED_LOAD_SQL = f"""
SELECT {sql.PLUG_KEY}, sum(held) AS covered_s, sum(value * held) / 3600 AS energy_wh,
       sum(value * held) / nullif(sum(held), 0) AS weighted_load
FROM (SELECT *, epoch(next_at - measured_at) AS gap, if(gap <= 7200, gap, 0) AS held
      FROM {_SERIES_SQL} WHERE property = 1)
GROUP BY ALL"""

PLUG_REPORTING_GAPS_SQL = f"""
WITH instants AS (SELECT DISTINCT {sql.PLUG_KEY}, measured_at AS last_seen
                  FROM {sql.IDENTIFIED_READINGS} WHERE measured_at IS NOT NULL)
SELECT *, epoch(coalesce(next_seen, (SELECT max(last_seen) FROM instants)) - last_seen) AS gap_s
FROM (SELECT *, lead(last_seen) OVER (PARTITION BY {sql.PLUG_KEY} ORDER BY last_seen) AS next_seen
      FROM instants)
WHERE coalesce(next_seen, (SELECT max(last_seen) FROM instants)) > last_seen + INTERVAL 2 HOUR"""

PLUG_USAGE_SESSIONS_SQL = f"""
SELECT {sql.PLUG_KEY}, min(measured_at) AS started_at, max(measured_at) AS ended_at,
       count(*) AS readings, max(value) AS peak_load, avg(value) AS mean_load
FROM (SELECT *, sum(if(previous_value > 10 AND epoch(measured_at - previous_at) <= 7200, 0, 1))
                OVER (PARTITION BY {sql.PLUG_KEY} ORDER BY measured_at) AS session
      FROM {_SERIES_SQL} WHERE property = 1 AND value > 10)
GROUP BY {sql.PLUG_KEY}, session"""

RESAMPLE_PLUG_LOAD_SQL = f"""
WITH loads AS (SELECT * FROM {_SERIES_SQL} WHERE property = 1),
     grid AS (SELECT {sql.PLUG_KEY},
                     unnest(generate_series(date_trunc('hour', min(measured_at)),
                         max(measured_at) + INTERVAL 2 HOUR, INTERVAL 15 MINUTE)) AS measured_at
              FROM loads GROUP BY {sql.PLUG_KEY})
SELECT {sql.PLUG_KEY}, grid.measured_at AS grid_time, value AS load_w, loads.measured_at
FROM grid ASOF JOIN loads USING ({sql.PLUG_KEY}, measured_at)
WHERE grid.measured_at <= loads.measured_at + INTERVAL 2 HOUR"""

ATTACH_COUNTER_TO_LOAD_SQL = f"""
SELECT {sql.PLUG_KEY}, loads.measured_at, loads.value AS load_w,
       counters.value AS work_wh, counters.measured_at AS work_at
FROM (SELECT * FROM {_SERIES_SQL} WHERE property = 1) loads
ASOF LEFT JOIN (SELECT * FROM {_SERIES_SQL} WHERE property = 0) counters
USING ({sql.PLUG_KEY}, measured_at)"""

PLUG_DATA_QUALITY_SQL = f"""
SELECT shard,
       CASE WHEN house_id IS NULL OR household_id IS NULL OR plug_id IS NULL THEN 'missing_key'
            WHEN property IS NULL OR property NOT IN (0, 1) THEN 'bad_property'
            WHEN value IS NULL THEN 'missing_value' WHEN NOT isfinite(value) THEN 'not_finite'
            WHEN value < 0 THEN 'negative' WHEN measured_at IS NULL THEN 'missing_time'
            ELSE 'ok' END AS verdict,
       count(*) AS readings,
       count(*) - count(DISTINCT (reading_id, measured_at, value, property, {sql.PLUG_KEY}, source))
           AS repeats
FROM plug_readings GROUP BY ALL"""

INGEST_DELAY_PERCENTILES_SQL = f"""
SELECT source, count(*) AS readings, count(*) FILTER (delay > 60) AS late,
       {sql.percentiles_of("delay")}, max(delay) AS max_delay
FROM (SELECT source, (epoch_us(stored_at) - epoch_us(measured_at)) / 1e6 AS delay
      FROM plug_readings WHERE measured_at IS NOT NULL)
GROUP BY source"""
