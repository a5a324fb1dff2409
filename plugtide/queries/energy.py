"""Mean load and energy consumption queries."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.operators import energy
from plugtide.operators.promotion import plug_readings_of
from plugtide.operators.readings import filter_valid_readings
from plugtide.operators.shards import DEFAULT_SHARDS, select_shards
from plugtide.plans.energy import (
    HOUSE_WORK_TABLE,
    PLUG_LOAD_TABLE,
    analyze_energy,
    refresh_energy,
)
from plugtide.queries import sql_parts as sql
from plugtide.schemas import LOAD, PLUG
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.results import write_result
from plugtide.sources.store import read_shards

SHARD_LIST = ",".join(DEFAULT_SHARDS)
# Simulates user input with extra whitespace, an empty entry and a duplicate.
HAND_TYPED_SHARD_LIST = (
    "readings_shard1, readings_shard2,,readings_shard3,readings_shard4,readings_shard5 ,"
    "readings,readings"
)

_SHARDED_SQL = (
    f"(SELECT * FROM {sql.VALID_READINGS} WHERE shard IN {sql.DEFAULT_SHARDS})"
)
_PLUG_ENERGY_SQL = f"""{sql.PLUG_KEY},
    count(*) FILTER (property = 1) AS load_count, count(*) FILTER (property = 0) AS work_count,
    avg(value) FILTER (property = 1) AS avg_load,
    max(value) FILTER (property = 0) - min(value) FILTER (property = 0) AS work_delta"""


def _read_sharded_readings(
    spark: SparkSession, data_dir: str, shards: str = SHARD_LIST
) -> DataFrame:
    return read_shards(spark, table_path(data_dir, "plug_readings"), shards)


def energy_analytics_job(
    spark: SparkSession,
    data_dir: str,
    shards: str = SHARD_LIST,
    output: str | None = None,
    mode: str = "append",
) -> DataFrame:
    """Write both energy tables from the given shards and return the run's summary metrics."""
    source_path = table_path(data_dir, "plug_readings")
    return analyze_energy(
        spark, source_path, shards, output or new_scratch_path(spark, "energy"), mode
    )


def avg_load_per_plug(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = "append"
) -> DataFrame:
    """Compute and store the mean load of every plug."""
    plug_loads = energy.avg_load_per_plug(_read_sharded_readings(spark, data_dir))
    return write_result(
        plug_loads, output or new_scratch_path(spark, "energy"), PLUG_LOAD_TABLE, mode
    )


def total_work_per_house(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = "append"
) -> DataFrame:
    """Compute and store each house's energy consumption from its plugs' work counters."""
    house_totals = energy.total_work_per_house(_read_sharded_readings(spark, data_dir))
    return write_result(
        house_totals,
        output or new_scratch_path(spark, "energy"),
        HOUSE_WORK_TABLE,
        mode,
    )


def overall_avg_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all load readings across the fleet."""
    return energy.overall_avg_load(_read_sharded_readings(spark, data_dir))


def overall_total_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global range (max - min) of work counter values across the fleet."""
    return energy.overall_total_work(_read_sharded_readings(spark, data_dir))


def scan_named_shards(
    spark: SparkSession, data_dir: str, shards: str = HAND_TYPED_SHARD_LIST
) -> DataFrame:
    """Return valid load readings from the listed shards; repeated shards yield duplicate rows."""
    loads = filter_valid_readings(_read_sharded_readings(spark, data_dir, shards), LOAD)
    return loads.select("shard", *PLUG, "value")


def work_delta_per_plug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plug's energy consumption as the range (max - min) of its work counter."""
    return energy.work_delta_per_plug(read_table(spark, data_dir, "plug_readings"))


def energy_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate load and work per plug directly from the schemaless document store."""
    documents = select_shards(read_table(spark, data_dir, "stored_documents"))
    return energy.format_energy_table(
        energy.aggregate_plug_totals(plug_readings_of(documents))
    )


def incremental_energy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-plug energy table incrementally, merging one ingestion date at a time."""
    readings = read_table(spark, data_dir, "plug_readings")
    return refresh_energy(readings, new_scratch_path(spark, "plug-energy"))


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean load and energy consumption at plug, household, house and fleet level."""
    return energy.energy_rollup(read_table(spark, data_dir, "plug_readings"))


def top_plugs_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three plugs per house by energy consumption."""
    return energy.top_plugs_per_house(read_table(spark, data_dir, "plug_readings"))


AVG_LOAD_PER_PLUG_SQL = f"""
SELECT {sql.PLUG_KEY}, avg(value) AS avg_load FROM {_SHARDED_SQL} WHERE property = 1 GROUP BY ALL"""

TOTAL_WORK_PER_HOUSE_SQL = f"""
SELECT house_id, sum(delta) AS total_work_wh
FROM (SELECT {sql.PLUG_KEY}, {sql.WORK_RANGE} AS delta
      FROM {_SHARDED_SQL} WHERE property = 0 GROUP BY {sql.PLUG_KEY})
GROUP BY house_id"""

OVERALL_AVG_LOAD_SQL = f"""
SELECT round(avg(value), 6) AS overall_avg_load FROM {_SHARDED_SQL} WHERE property = 1"""

OVERALL_TOTAL_WORK_SQL = f"""
SELECT if(count(*) > 0, round({sql.WORK_RANGE}, 6), NULL) AS overall_total_work_wh
FROM {_SHARDED_SQL} WHERE property = 0"""

ENERGY_ANALYTICS_JOB_SQL = f"""
SELECT (SELECT count(*) FROM ({AVG_LOAD_PER_PLUG_SQL})) AS avg_count,
       (SELECT count(*) FROM ({TOTAL_WORK_PER_HOUSE_SQL})) AS twh_count,
       ({OVERALL_AVG_LOAD_SQL}) AS overall_avg_load,
       ({OVERALL_TOTAL_WORK_SQL}) AS overall_total_work_wh"""

SCAN_NAMED_SHARDS_SQL = f"""
SELECT shard, {sql.PLUG_KEY}, value
FROM {sql.VALID_READINGS}
JOIN (SELECT trim(unnest(string_split('{HAND_TYPED_SHARD_LIST}', ','))) AS shard) USING (shard)
WHERE property = 1"""

WORK_DELTA_PER_PLUG_SQL = f"""
SELECT {sql.PLUG_KEY}, min(value) {sql.NOT_NAN_FILTER} AS min_work,
       max(value) {sql.NOT_NAN_FILTER} AS max_work, {sql.WORK_RANGE} AS work_delta
FROM {sql.VALID_READINGS} WHERE property = 0 GROUP BY {sql.PLUG_KEY}"""


def _coerce_number_sql(field: str) -> str:
    return rf"""CASE WHEN json_type(body, '$.{field}') = 'BOOLEAN'
                     THEN ((body ->> '$.{field}') = 'true')::DOUBLE
                     WHEN regexp_full_match(body ->> '$.{field}', '[-+0-9.eE]+')
                     THEN try_cast(body ->> '$.{field}' AS DOUBLE) END"""


ENERGY_FROM_DOCUMENTS_SQL = f"""
SELECT {_PLUG_ENERGY_SQL}
FROM (SELECT try_cast(trunc({_coerce_number_sql("house_id")}) AS BIGINT) AS house_id,
             try_cast(trunc({_coerce_number_sql("household_id")}) AS BIGINT) AS household_id,
             try_cast(trunc({_coerce_number_sql("plug_id")}) AS BIGINT) AS plug_id,
             {_coerce_number_sql("property")} AS property, {_coerce_number_sql("value")} AS value
      FROM {sql.PARSED_DOCUMENTS} WHERE shard IN {sql.DEFAULT_SHARDS})
WHERE COLUMNS(*) IS NOT NULL AND property IN (0, 1)
GROUP BY {sql.PLUG_KEY}"""

INCREMENTAL_ENERGY_REFRESH_SQL = f"""
SELECT {_PLUG_ENERGY_SQL}, max(stored_at)::DATE AS last_increment
FROM {sql.FINITE_READINGS} GROUP BY {sql.PLUG_KEY}"""

ENERGY_ROLLUP_SQL = f"""
SELECT CASE WHEN house_id IS NULL THEN 'all' WHEN household_id IS NULL THEN 'house'
            WHEN plug_id IS NULL THEN 'household' ELSE 'plug' END AS level,
       {sql.PLUG_KEY}, count(*) AS plugs,
       sum(avg_load * load_count) / sum(load_count) AS avg_load, sum(work_delta) AS work_wh
FROM (SELECT {_PLUG_ENERGY_SQL} FROM {sql.FINITE_READINGS} GROUP BY {sql.PLUG_KEY})
GROUP BY ROLLUP ({sql.PLUG_KEY}) HAVING count(*) > 0"""

TOP_PLUGS_PER_HOUSE_SQL = f"""
SELECT house_id,
       row_number() OVER (PARTITION BY house_id ORDER BY work_delta DESC, {sql.PLUG_KEY})::INT AS rank,
       household_id, plug_id, work_delta,
       work_delta / nullif(sum(work_delta) OVER (PARTITION BY house_id), 0) AS share
FROM (SELECT {sql.PLUG_KEY}, max(value) - min(value) AS work_delta
      FROM {sql.FINITE_READINGS} WHERE property = 0 GROUP BY ALL)
QUALIFY rank <= 3"""
