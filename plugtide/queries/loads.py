"""House load curve and load distribution queries."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.operators import load_curves, ranks, sketches
from plugtide.operators.readings import filter_finite_readings
from plugtide.plans import training
from plugtide.queries import sql_parts as sql
from plugtide.schemas import LOAD
from plugtide.scratch import new_scratch_path
from plugtide.sources.dataset import read_table


def hourly_house_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly load curve for each house."""
    return load_curves.hourly_house_load(read_table(spark, data_dir, "plug_readings"))


def daily_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour and load factor per house and day."""
    return load_curves.daily_peak_demand(hourly_house_load(spark, data_dir))


def forecast_house_load_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast house load two hours ahead from current load and the target hour's historical median."""
    return load_curves.forecast_by_median(hourly_house_load(spark, data_dir))


def learn_house_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a day-ahead model of hourly house load and evaluate it on the last day."""
    readings = read_table(spark, data_dir, "plug_readings")
    return training.train_day_ahead(readings, new_scratch_path(spark, "day-ahead"))


def outlier_plug_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of plugs whose median load exceeds the fleet median, per house and hour."""
    return load_curves.outlier_plug_share(read_table(spark, data_dir, "plug_readings"))


def load_percentiles_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact load percentiles per house, regardless of the number of readings."""
    loads = filter_finite_readings(read_table(spark, data_dir, "plug_readings"), LOAD)
    return ranks.percentiles(loads, ["house_id"], "value").withColumnRenamed(
        "n", "readings"
    )


def load_ecdf_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of each house's load readings for a load duration curve."""
    loads = filter_finite_readings(read_table(spark, data_dir, "plug_readings"), LOAD)
    return ranks.ecdf(loads, ["house_id"], "value")


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load percentiles per house and across the fleet."""
    return sketches.load_percentiles(read_table(spark, data_dir, "plug_readings"))


HOURLY_HOUSE_LOAD_SQL = f"SELECT * FROM {sql.HOURLY_LOAD}"

DAILY_PEAK_DEMAND_SQL = f"""
SELECT house_id, hour_start::DATE AS day, count(*) AS hours,
       first(hour_start ORDER BY round(load_w, 6) DESC, hour_start) AS peak_hour,
       max(load_w) AS peak_load, avg(load_w) AS mean_load,
       if(max(load_w) > 0, avg(load_w) / max(load_w), NULL) AS load_factor
FROM {sql.HOURLY_LOAD} GROUP BY house_id, day"""

FORECAST_HOUSE_LOAD_BY_MEDIAN_SQL = f"""
WITH hourly AS {sql.HOURLY_LOAD},
     origins AS (SELECT *, hour_start + INTERVAL 2 HOUR AS target_hour FROM hourly)
SELECT o.house_id, o.target_hour, count(*) FILTER (h.hour_start < o.target_hour) AS history_days,
       coalesce((o.load_w + median(h.load_w) FILTER (h.hour_start < o.target_hour)) / 2, o.load_w)
           AS predicted_load,
       max(h.load_w) FILTER (h.hour_start = o.target_hour) AS actual_load
FROM origins o
LEFT JOIN hourly h ON h.house_id = o.house_id AND hour(h.hour_start) = hour(o.target_hour)
GROUP BY o.house_id, o.target_hour, o.load_w"""

OUTLIER_PLUG_SHARE_SQL = f"""
WITH loads AS (SELECT *, date_trunc('hour', measured_at) AS hour_start
               FROM {sql.TIMESTAMPED_READINGS} WHERE property = 1),
     fleet AS (SELECT hour_start, list_sort(list(value))[(count(*) + 1) // 2] AS fleet_median
               FROM loads GROUP BY hour_start),
     own AS (SELECT house_id, hour_start, list_sort(list(value))[(count(*) + 1) // 2] AS median
             FROM loads GROUP BY {sql.PLUG_KEY}, hour_start)
SELECT house_id, hour_start, fleet_median, count(*) AS plugs,
       count(*) FILTER (median > fleet_median) AS high_plugs, high_plugs / plugs AS share
FROM own JOIN fleet USING (hour_start) GROUP BY house_id, hour_start, fleet_median"""

LOAD_PERCENTILES_PER_HOUSE_SQL = f"""
SELECT house_id, count(*) AS readings, {sql.percentiles_of("value")}
FROM {sql.FINITE_READINGS} WHERE property = 1 GROUP BY house_id"""

LOAD_ECDF_PER_HOUSE_SQL = f"""
SELECT house_id, rank, value, rank / n AS cdf, n
FROM (SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY value) AS rank,
             count(*) OVER (PARTITION BY house_id) AS n
      FROM {sql.FINITE_READINGS} WHERE property = 1)"""
