"""Hourly load curves per house and the metrics derived from them.

Windows run over hourly aggregates, so their size is bounded by the time range, not the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.times import (
    SECONDS_PER_HOUR,
    floor_time,
    shift_time,
    utc_date,
    utc_hour,
)
from plugtide.operators.ranks import lower_median
from plugtide.operators.readings import filter_timestamped_readings
from plugtide.operators.skew import broadcast_if_small
from plugtide.schemas import LOAD, PLUG
from plugtide.scratch import materialize

# Loads are compared at this precision so that ties do not depend on floating-point summation order.
TIE_DECIMALS = 6


def loads_by_hour(readings: DataFrame) -> DataFrame:
    """Return valid load readings with their event time truncated to the UTC hour."""
    hour_start = floor_time("measured_at", SECONDS_PER_HOUR).alias("hour_start")
    return filter_timestamped_readings(readings, LOAD).select(
        *PLUG, hour_start, "value"
    )


def hourly_plug_load(readings: DataFrame) -> DataFrame:
    """Compute each plug's mean load and reading count for every hour in which it has readings."""
    return (
        loads_by_hour(readings)
        .groupBy(*PLUG, "hour_start")
        .agg(F.avg("value").alias("load_w"), F.count("*").alias("readings"))
    )


def hourly_house_load(readings: DataFrame) -> DataFrame:
    """Compute each house's hourly load as the sum of its plug means, so reporting frequency does not bias it."""
    return (
        hourly_plug_load(readings)
        .groupBy("house_id", "hour_start")
        .agg(
            F.sum("load_w").alias("load_w"),
            F.count("*").alias("plugs"),
            F.sum("readings").alias("readings"),
        )
    )


def daily_peak_demand(hourly_load: DataFrame) -> DataFrame:
    """Compute each house's peak hour and load factor per UTC day, breaking ties by earliest hour."""
    peak_sort_key = F.struct(
        (-F.round("load_w", TIE_DECIMALS)).alias("order"), "hour_start"
    )
    return (
        hourly_load.groupBy("house_id", utc_date("hour_start").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.min(peak_sort_key)["hour_start"].alias("peak_hour"),
            F.max("load_w").alias("peak_load"),
            F.avg("load_w").alias("mean_load"),
        )
        .withColumn(
            "load_factor",
            F.expr("CASE WHEN peak_load > 0 THEN mean_load / peak_load END"),
        )
    )


def forecast_by_median(hourly_load: DataFrame, hours_ahead: int = 2) -> DataFrame:
    """Forecast each hour's load as the average of the current load and that hour's historical median.

    The median covers the target hour on all earlier days. Current and actual loads are aligned on the
    target hour, which avoids self-joins for both the history and the actual load.
    """
    null_load = F.lit(None).cast("double")
    target_hour = shift_time("hour_start", hours_ahead * SECONDS_PER_HOUR)
    actual_row = F.struct(F.col("hour_start"), null_load, F.col("load_w"))
    current_row = F.struct(target_hour, F.col("load_w"), null_load)
    schema = "struct<target_hour: timestamp, current_load: double, actual_load: double>"
    history_window = (
        Window.partitionBy("house_id", utc_hour("target_hour"))
        .orderBy("target_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    median_load = F.percentile("actual_load", 0.5).over(history_window)
    return (
        hourly_load.select(
            "house_id",
            F.inline(F.array(actual_row.cast(schema), current_row.cast(schema))),
        )
        .repartition("house_id")
        .groupBy("house_id", "target_hour")
        .agg(
            F.max("current_load").alias("current_load"),
            F.max("actual_load").alias("actual_load"),
        )
        .select(
            "house_id",
            "target_hour",
            F.count("actual_load").over(history_window).alias("history_days"),
            F.coalesce((F.col("current_load") + median_load) / 2, "current_load").alias(
                "predicted_load"
            ),
            "actual_load",
        )
        .filter("predicted_load IS NOT NULL")
    )


def outlier_plug_share(readings: DataFrame) -> DataFrame:
    """Compute the share of plugs whose lower median load exceeds the fleet's, per house and hour.

    A plug's lower median exceeds a value exactly when more than half its readings do, so a count
    replaces the per-plug sort.
    """
    loads = loads_by_hour(readings)
    fleet_medians = lower_median(loads, ["hour_start"], "value").withColumnRenamed(
        "value", "fleet_median"
    )
    return (
        loads.join(broadcast_if_small(materialize(fleet_medians)), "hour_start")
        .groupBy(*PLUG, "hour_start", "fleet_median")
        .agg(F.expr("2 * count_if(value > fleet_median) > count(*)").alias("high"))
        .groupBy("house_id", "hour_start", "fleet_median")
        .agg(F.count("*").alias("plugs"), F.count_if("high").alias("high_plugs"))
        .withColumn("share", F.expr("high_plugs / plugs"))
    )
