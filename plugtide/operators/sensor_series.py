"""Sensor time series analyses: publish rates, stuck values and correlation with plug load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.numbers import is_finite
from plugtide.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
)
from plugtide.operators.load_curves import TIE_DECIMALS
from plugtide.operators.ordered import find_runs
from plugtide.operators.readings import (
    deduplicate_by_timestamp,
    filter_not_null,
    sensor_values,
    with_event_time,
)
from plugtide.operators.sensor_specs import requested_rates
from plugtide.operators.sessions import merge_spans, readings_to_spans
from plugtide.schemas import LOAD, SENSOR_KEY

# Publishers clamp both the rate multiplier and the rate in hertz to this minimum.
MIN_RATE = 0.001
STUCK_AFTER_READINGS = 5
MIN_CORRELATED_HOURS = 3


def compare_publish_rates(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Compare each profile entry's configured rate with the rate observed while the device is publishing."""
    timestamps = with_event_time(readings).select(*SENSOR_KEY, "measured_at").distinct()
    observed = (
        merge_spans(readings_to_spans(timestamps, SENSOR_KEY), SENSOR_KEY)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.sum(F.col("readings") - 1).alias("intervals"),
            (F.sum(micros_between("started_at", "ended_at")) / MICROS_PER_SECOND).alias(
                "active_s"
            ),
        )
    )
    min_rate = F.lit(MIN_RATE)
    multiplier = F.greatest(min_rate, F.coalesce("rate_multiplier", F.lit(1.0)))
    expected_rate = F.greatest(min_rate, F.col("hz") * multiplier) * F.greatest(
        F.lit(1), "burst"
    )
    return (
        requested_rates(configs)
        .join(configs.select("device_id", "rate_multiplier"), "device_id")
        .join(observed, list(SENSOR_KEY), "left")
        .select(
            *SENSOR_KEY,
            expected_rate.alias("expected_per_s"),
            F.coalesce("intervals", F.lit(0)).alias("intervals"),
            F.try_divide("intervals", "active_s").alias("observed_per_s"),
        )
        .withColumn("ratio", F.expr("observed_per_s / expected_per_s"))
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = STUCK_AFTER_READINGS
) -> DataFrame:
    """Find runs in which a sensor reported the same value at least ``min_readings`` times in a row."""
    series = deduplicate_by_timestamp(
        with_event_time(sensor_values(readings)), SENSOR_KEY
    )
    return (
        find_runs(
            series,
            SENSOR_KEY,
            "measured_at",
            floor_time("measured_at", 5 * SECONDS_PER_MINUTE),
            "value",
        )
        .filter(F.col("readings") >= min_readings)
        .select(*SENSOR_KEY, "started_at", "ended_at", "readings", "value")
    )


def correlate_load_with_sensors(
    plug_readings: DataFrame, sensor_readings: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of hourly mean plug load and sensor level per site and sensor type.

    The result is null if there are too few hours, or if either series is constant up to rounding error.
    """

    def hourly_mean(
        readings: DataFrame, output_col: str, *extra_keys: str
    ) -> DataFrame:
        hour = floor_time("measured_at", SECONDS_PER_HOUR).alias("hour_start")
        valid_readings = filter_not_null(readings, "source", "measured_at")
        return valid_readings.groupBy("source", hour, *extra_keys).agg(
            F.avg("value").alias(output_col)
        )

    def has_variance(column: str):
        return F.round(F.min(column), TIE_DECIMALS) < F.round(
            F.max(column), TIE_DECIMALS
        )

    loads = plug_readings.filter((F.col("property") == LOAD) & is_finite("value"))
    levels = with_event_time(sensor_values(sensor_readings))
    is_defined = (
        (F.count("*") >= MIN_CORRELATED_HOURS)
        & has_variance("load")
        & has_variance("level")
    )
    # In ANSI mode, the built-in `corr` fails on a constant series before any guard can apply.
    stddev_product = F.stddev_pop("load") * F.stddev_pop("level")
    correlation = F.when(
        is_defined, F.try_divide(F.covar_pop("load", "level"), stddev_product)
    )
    return (
        hourly_mean(levels, "level", "sensor_type")
        .join(hourly_mean(loads, "load"), ["source", "hour_start"])
        .groupBy("source", "sensor_type")
        .agg(F.count("*").alias("hours"), correlation.alias("correlation"))
    )
