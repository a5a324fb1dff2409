"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.times import utc_date
from plugtide.operators.ranks import PERCENTS
from plugtide.operators.readings import (
    filter_finite_readings,
    filter_not_null,
    sensor_values,
)
from plugtide.schemas import LOAD, PLUG
from plugtide.scratch import materialize

# A percentile's relative rank error within its group is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
# 2^14 registers: 8 KB per sketch, and a standard error under 1%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has about 0.1% rank error and, unlike percentile_approx, can be merged in stages.
KLL_SIZE = 2048

_MERGE_FAN_IN = 256


def load_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate load percentiles per house and for the whole fleet (null ``house_id``).

    A large house has one sketch per task and the fleet has one per house, so both use a two-stage merge.
    """

    def merge_sketches(sketches: DataFrame, key: Column | str) -> DataFrame:
        sketch = F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
        return sketches.groupBy(key).agg(F.sum("readings").alias("readings"), sketch)

    partial_sketches = (
        filter_finite_readings(readings, LOAD)
        .withColumn("lane", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("house_id", "lane")
        .agg(
            F.count("*").alias("readings"),
            F.kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"),
        )
    )
    house_sketches = materialize(merge_sketches(partial_sketches, "house_id"))
    bucket_sketches = merge_sketches(
        house_sketches, F.pmod(F.hash("house_id"), F.lit(_MERGE_FAN_IN))
    )
    fleet_sketch = merge_sketches(bucket_sketches, F.lit(None).cast("bigint"))
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in PERCENTS
    ]
    return house_sketches.union(fleet_sketch).select("house_id", "readings", *estimates)


def sensor_ecdf(readings: DataFrame) -> DataFrame:
    """Return each sensor type's ECDF as approximate percentiles 1 to 100."""
    percentiles = F.percentile_approx(
        "value", [p / 100 for p in range(1, 101)], RANK_ACCURACY
    )
    return (
        sensor_values(readings)
        .groupBy("sensor_type")
        .agg(percentiles.alias("curve"), F.count("*").alias("readings"))
        .select(
            "sensor_type", F.posexplode("curve").alias("percent", "value"), "readings"
        )
        .withColumn("percent", F.col("percent") + 1)
    )


def frequent_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all keys with at least ``min_share`` of their topic's records, and none below half that share.

    A per-task frequent-items sketch avoids shuffling every rare key. Its count error is at most
    3.5 / max_tracked of the topic's records, well within the ``min_share / 4`` margin used here.
    """
    share_threshold = 0.75 * min_share
    k = int(2 / min_share)
    max_tracked = int(50 / min_share)
    top_k = F.expr(f"approx_top_k(hex(msg_key), {k}, {max_tracked})")
    return (
        filter_not_null(messages, "msg_key")
        .groupBy("topic")
        .agg(top_k.alias("top"), F.count("*").alias("topic_records"))
        .select(
            "topic", F.inline("top").alias("key_hex", "est_records"), "topic_records"
        )
        .filter(F.col("est_records") >= share_threshold * F.col("topic_records"))
    )


def daily_activity(readings: DataFrame) -> DataFrame:
    """Return the reading count and HLL sketches of the active plugs and houses per UTC day."""
    return (
        filter_not_null(readings, *PLUG, "measured_at")
        .groupBy(utc_date("measured_at").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg(F.xxhash64(*PLUG), DISTINCT_PRECISION).alias(
                "plug_sketch"
            ),
            F.hll_sketch_agg("house_id", DISTINCT_PRECISION).alias("house_sketch"),
        )
    )


def activity_by_day(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active plugs and houses per day, and the cumulative number of distinct plugs.

    The unpartitioned window only processes one row per day.
    """
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "day",
        "readings",
        F.hll_sketch_estimate("plug_sketch").alias("plugs"),
        F.hll_sketch_estimate("house_sketch").alias("houses"),
        F.hll_sketch_estimate(
            F.hll_union_agg("plug_sketch").over(cumulative_window)
        ).alias("plugs_to_date"),
    )


def activity_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Summarize activity over an inclusive date range in one row, using only the daily sketches."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    return daily_sketches.filter(F.col("day").between(start_date, end_date)).agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        estimate_distinct("plug_sketch").alias("plugs"),
        estimate_distinct("house_sketch").alias("houses"),
    )
