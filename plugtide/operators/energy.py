"""Mean load and energy use of plugs, houses and the whole fleet.

Every metric derives from the *plug totals*: the count and sum of the load readings and the range of
the work counter. These aggregates combine map-side, so a hot plug or house key causes no skew, and
totals from incremental batches can be merged into overall totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.operators.readings import filter_finite_readings, filter_valid_readings
from plugtide.schemas import LOAD, PLUG, WORK

SUMMARY_DECIMALS = 6


def aggregate_plug_totals(readings: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate each plug's valid load and work readings in a single scan.

    A NaN load makes ``load_sum`` NaN. A NaN counter value is counted but excluded from the range.
    """
    value = F.col("value")
    load = F.when(F.col("property") == LOAD, value)
    work = F.when(F.col("property") == WORK, value)
    counter = F.when(~F.isnan(value), work)
    return (
        filter_valid_readings(readings, LOAD, WORK)
        .groupBy(*PLUG, *extra_group_cols)
        .agg(
            F.count(load).alias("load_count"),
            F.sum(load).alias("load_sum"),
            F.count(work).alias("work_count"),
            F.min(counter).alias("min_work"),
            F.max(counter).alias("max_work"),
        )
    )


def merge_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals into one row per plug, computing any extra aggregates as well."""
    return totals.groupBy(*PLUG).agg(
        F.sum("load_count").alias("load_count"),
        F.sum("load_sum").alias("load_sum"),
        F.sum("work_count").alias("work_count"),
        F.min("min_work").alias("min_work"),
        F.max("max_work").alias("max_work"),
        *extra_aggs,
    )


def counter_range(min_value: Column, max_value: Column) -> Column:
    """Return the difference between two work counter values, or 0 if it is null or NaN."""
    return F.coalesce(F.nanvl(max_value - min_value, F.lit(0.0)), F.lit(0.0))


def plug_energy(totals: DataFrame) -> DataFrame:
    """Add ``avg_load`` and ``work_delta`` to plug totals; each is null if its property has no readings."""
    delta = counter_range(F.col("min_work"), F.col("max_work"))
    return totals.withColumns(
        {
            "avg_load": F.try_divide("load_sum", "load_count"),
            "work_delta": F.when(F.col("work_count") > 0, delta),
        }
    )


def format_energy_table(totals: DataFrame) -> DataFrame:
    """Format plug totals for reporting, with both reading counts, the mean load and the work delta."""
    return plug_energy(totals).drop("load_sum", "min_work", "max_work")


def mean_load_per_plug(totals: DataFrame) -> DataFrame:
    """Return the mean load of each plug that has load readings."""
    return plug_energy(totals).filter("load_count > 0").select(*PLUG, "avg_load")


def house_work(totals: DataFrame) -> DataFrame:
    """Count the plugs with work readings in each house and sum their work."""
    return (
        plug_energy(totals)
        .filter("work_count > 0")
        .groupBy("house_id")
        .agg(F.count("*").alias("plugs"), F.sum("work_delta").alias("total_work_wh"))
    )


def summarize_energy(totals: DataFrame) -> DataFrame:
    """Return one row with the counts of plugs reporting load and houses reporting work, plus overall metrics.

    ``overall_avg_load`` is the mean of all load readings, not of the per-plug means.
    ``overall_total_work_wh`` is the range across all counters, not a sum over houses.
    """
    house_totals = totals.groupBy("house_id").agg(
        F.count_if(F.col("load_count") > 0).alias("load_plugs"),
        *(F.sum(name).alias(name) for name in ("load_count", "load_sum", "work_count")),
        F.min("min_work").alias("min_work"),
        F.max("max_work").alias("max_work"),
    )
    mean = F.try_divide(F.sum("load_sum"), F.sum("load_count"))
    work = F.when(
        F.sum("work_count") > 0, counter_range(F.min("min_work"), F.max("max_work"))
    )
    return house_totals.agg(
        F.coalesce(F.sum("load_plugs"), F.lit(0)).alias("avg_count"),
        F.count_if(F.col("work_count") > 0).alias("twh_count"),
        F.round(mean, SUMMARY_DECIMALS).alias("overall_avg_load"),
        F.round(work, SUMMARY_DECIMALS).alias("overall_total_work_wh"),
    )


def avg_load_per_plug(readings: DataFrame) -> DataFrame:
    """Return the arithmetic mean of each plug's load readings, not weighted by time."""
    return mean_load_per_plug(
        aggregate_plug_totals(filter_valid_readings(readings, LOAD))
    )


def work_delta_per_plug(readings: DataFrame) -> DataFrame:
    """Return the range of each plug's work counter. Event time is ignored, so resets are not corrected."""
    totals = aggregate_plug_totals(filter_valid_readings(readings, WORK))
    return plug_energy(totals).select(*PLUG, "min_work", "max_work", "work_delta")


def total_work_per_house(readings: DataFrame) -> DataFrame:
    """Sum the counter ranges of each house's plugs, in the unit of the input."""
    return house_work(
        aggregate_plug_totals(filter_valid_readings(readings, WORK))
    ).drop("plugs")


def overall_avg_load(readings: DataFrame) -> DataFrame:
    """Return one row with the mean of all load readings; null if there are none."""
    mean = F.round(F.avg("value"), SUMMARY_DECIMALS)
    return filter_valid_readings(readings, LOAD).agg(mean.alias("overall_avg_load"))


def overall_total_work(readings: DataFrame) -> DataFrame:
    """Return one row with the range across all work counters; null if there are none."""
    counter = F.when(~F.isnan("value"), F.col("value"))
    work = F.when(F.count("*") > 0, counter_range(F.min(counter), F.max(counter)))
    return filter_valid_readings(readings, WORK).agg(
        F.round(work, SUMMARY_DECIMALS).alias("overall_total_work_wh")
    )


def energy_rollup(readings: DataFrame) -> DataFrame:
    """Roll up mean load and work at the plug, household, house and fleet levels."""
    levels = F.lit(["plug", "household", "house", "all"])
    return (
        plug_energy(aggregate_plug_totals(filter_finite_readings(readings, LOAD, WORK)))
        .rollup(*PLUG)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("plugs"),
            F.try_divide(F.sum("load_sum"), F.sum("load_count")).alias("avg_load"),
            F.sum("work_delta").alias("work_wh"),
        )
        .select("level", *PLUG, "plugs", "avg_load", "work_wh")
    )


def top_plugs_per_house(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each house's top plugs by work, with their share of the house total.

    The rank filter is also applied before the shuffle, so each task shuffles only a few plugs per house.
    """
    plug_work = work_delta_per_plug(filter_finite_readings(readings, WORK))
    house_totals = plug_work.groupBy("house_id").agg(
        F.sum("work_delta").alias("house_work")
    )
    rank_window = Window.partitionBy("house_id").orderBy(
        F.desc("work_delta"), *PLUG[1:]
    )
    share = F.try_divide("work_delta", "house_work").alias("share")
    return (
        plug_work.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(house_totals, "house_id")
        .select("house_id", "rank", *PLUG[1:], "work_delta", share)
    )
