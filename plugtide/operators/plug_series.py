"""Time series analyses of each plug's readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    utc_date,
)
from plugtide.operators.ordered import (
    aggregate_as_of,
    find_runs,
    with_next,
    with_previous,
)
from plugtide.operators.readings import (
    deduplicate_by_timestamp,
    filter_not_null,
    filter_timestamped_readings,
)
from plugtide.schemas import LOAD, PLUG, WORK

OUTAGE_S = 2 * SECONDS_PER_HOUR
SWITCHED_ON_W = 10.0


def _slice() -> Column:
    """Slice by day. Plug timestamps are whole seconds, so a series has at most 86,400 per slice."""
    return floor_time("measured_at", SECONDS_PER_DAY)


def _deduplicated_series(readings: DataFrame, property_code: int) -> DataFrame:
    return deduplicate_by_timestamp(
        filter_timestamped_readings(readings, property_code), PLUG
    )


def _with_next_timestamp(series: DataFrame) -> DataFrame:
    # Including all columns in the seed rows lets Spark reuse one shuffle for both the seeds and the data.
    paired = with_next(
        series, PLUG, "measured_at", _slice(), series.drop(*PLUG).columns
    )
    return paired.withColumn("next_at", F.col("next.measured_at")).drop("next")


def daily_energy_with_resets(readings: DataFrame) -> DataFrame:
    """Compute each house's energy per UTC day from its counter deltas.

    A decrease is treated as a counter reset, with the counter assumed to restart from zero.
    """
    was_reset = F.expr("value < previous.value")
    delta = F.when(was_reset, F.expr("greatest(value, 0)")).otherwise(
        F.expr("value - previous.value")
    )
    return (
        with_previous(
            _deduplicated_series(readings, WORK),
            PLUG,
            "measured_at",
            _slice(),
            ["value"],
        )
        .filter("previous IS NOT NULL")
        .groupBy(*PLUG, utc_date("measured_at").alias("day"))
        .agg(F.sum(delta).alias("energy_wh"), F.count_if(was_reset).alias("resets"))
        .groupBy("house_id", "day")
        .agg(
            F.sum("energy_wh").alias("energy_wh"),
            F.sum("resets").alias("resets"),
            F.count("*").alias("plugs"),
        )
    )


def time_weighted_load(readings: DataFrame, outage_s: int = OUTAGE_S) -> DataFrame:
    """Compute each plug's mean load, weighted by the time until the next reading and excluding outages."""
    interval_micros = micros_between("measured_at", "next_at")
    covered_micros = F.when(
        interval_micros <= outage_s * MICROS_PER_SECOND, interval_micros
    ).otherwise(0)
    covered_s = F.sum(covered_micros) / MICROS_PER_SECOND
    watt_seconds = F.sum(F.col("value") * (covered_micros / MICROS_PER_SECOND))
    return (
        _with_next_timestamp(_deduplicated_series(readings, LOAD))
        .groupBy(*PLUG)
        .agg(
            covered_s.alias("covered_s"),
            (watt_seconds / SECONDS_PER_HOUR).alias("energy_wh"),
            F.try_divide(watt_seconds, covered_s).alias("weighted_load"),
        )
    )


def find_reporting_gaps(readings: DataFrame, outage_s: int = OUTAGE_S) -> DataFrame:
    """Find each plug's gaps longer than ``outage_s``. Open gaps extend to the latest reading of any plug."""
    timestamps = filter_not_null(readings, *PLUG, "measured_at").select(
        *PLUG, "measured_at"
    )
    max_timestamp = timestamps.select(F.max("measured_at")).scalar()
    return (
        _with_next_timestamp(timestamps.distinct())
        .select(
            *PLUG,
            F.col("measured_at").alias("last_seen"),
            F.col("next_at").alias("next_seen"),
            seconds_between("measured_at", F.coalesce("next_at", max_timestamp)).alias(
                "gap_s"
            ),
        )
        .filter(F.col("gap_s") > outage_s)
    )


def find_usage_sessions(
    readings: DataFrame, switched_on_w: float = SWITCHED_ON_W, outage_s: int = OUTAGE_S
) -> DataFrame:
    """Find the sessions in which a plug's load stayed above ``switched_on_w`` without an outage."""
    value = F.col("value")
    loads = _deduplicated_series(readings, LOAD).withColumns(
        {"is_on": value > switched_on_w, "peak_load": value, "load_sum": value}
    )
    measures = {"peak_load": F.max, "load_sum": F.sum}
    return (
        find_runs(loads, PLUG, "measured_at", _slice(), "is_on", outage_s, measures)
        .filter("is_on")
        .withColumn("mean_load", F.expr("load_sum / readings"))
        .drop("is_on", "load_sum")
    )


def resample_load(
    readings: DataFrame, step_s: int = 15 * SECONDS_PER_MINUTE, outage_s: int = OUTAGE_S
) -> DataFrame:
    """Resample each plug's load to a regular time grid, forward-filling for at most ``outage_s``.

    Each reading is exploded into the few grid times it covers, which avoids building and joining a grid.
    """
    step_micros = F.lit(step_s * MICROS_PER_SECOND)
    measured_micros = F.unix_micros("measured_at")
    fill_start = measured_micros + F.pmod(-measured_micros, step_micros)
    fill_end = F.least(
        F.unix_micros("next_at") - 1, measured_micros + outage_s * MICROS_PER_SECOND
    )
    return (
        _with_next_timestamp(_deduplicated_series(readings, LOAD))
        .withColumn(
            "tick",
            F.explode(
                F.when(
                    fill_start <= fill_end,
                    F.sequence(fill_start, fill_end, step_micros),
                )
            ),
        )
        .select(
            *PLUG,
            F.timestamp_micros("tick").alias("grid_time"),
            F.col("value").alias("load_w"),
            "measured_at",
        )
    )


def attach_counter_to_load(readings: DataFrame) -> DataFrame:
    """As-of join each load reading to the value and time of its plug's latest work reading, of any age."""
    loads = _deduplicated_series(readings, LOAD).withColumnRenamed("value", "load_w")
    counters = _deduplicated_series(readings, WORK).withColumns(
        {"work_wh": F.col("value"), "work_at": F.col("measured_at")}
    )
    aggregates = {
        "work_wh": F.max_by("work_wh", "work_at"),
        "work_at": F.max("work_at"),
    }
    return aggregate_as_of(loads, counters, PLUG, "measured_at", _slice(), aggregates)
