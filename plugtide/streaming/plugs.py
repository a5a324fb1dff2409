"""Live tables over a stream of plug readings. Each job stores its files under its own ``folder``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    shift_time,
    utc_date,
)
from plugtide.operators.energy import house_work, aggregate_plug_totals
from plugtide.operators.readings import (
    filter_not_null,
    filter_timestamped_readings,
    filter_valid_readings,
)
from plugtide.operators.skew import choose_join_strategy, salted_join, repeat_rows
from plugtide.schemas import LOAD, PLUG, WORK
from plugtide.scratch import Scratch, cached
from plugtide.sources.tables import BatchId, KeyedTable, VersionedTable, key_bucket
from plugtide.streaming.runner import (
    LiveTable,
    for_each_batch,
    for_each_change,
    materialize_aggregate,
)

READING_KEY_COLUMNS = ("reading_id", "measured_at", "property", "value", *PLUG)
PAIR_WINDOW_S = 60

_PAIRS_SCHEMA = (
    "house_id bigint, household_id bigint, plug_id bigint, "
    "load_at timestamp, load_w double, work_at timestamp, work_wh double"
)


def avg_load_per_plug(
    readings: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a live table of average load per plug."""
    plug_stats = (
        filter_valid_readings(readings, LOAD)
        .groupBy(*PLUG)
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("avg_load"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    return materialize_aggregate(plug_stats, PLUG, folder, every)


def total_work_per_house(
    readings: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain a live table of total energy use per house.

    Spark cannot chain two aggregations in update mode, so the stream upserts each plug's counter range
    into a table bucketed by house, then recomputes the house totals for the affected partitions.
    """
    spark = readings.sparkSession
    plug_totals = aggregate_plug_totals(filter_valid_readings(readings, WORK))
    plug_table = KeyedTable(
        spark, f"{folder}/plugs", plug_totals.schema, PLUG, key_bucket("house_id")
    )
    house_table = KeyedTable(
        spark, f"{folder}/result", house_work(plug_totals).schema, ["house_id"]
    )

    def upsert_totals(updates: DataFrame) -> None:
        affected_partitions = plug_table.upsert(updates)
        house_table.upsert(
            house_work(plug_table.read(affected_partitions.__contains__))
        )

    return LiveTable(
        for_each_change(plug_totals, upsert_totals, f"{folder}/checkpoint", every),
        house_table,
    )


def sliding_house_load(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> LiveTable:
    """Maintain a live table of average and peak plug load per house and sliding window, including late data."""
    window_stats = (
        filter_timestamped_readings(readings, LOAD)
        .groupBy(
            "house_id",
            F.window("measured_at", length, slide)["start"].alias("window_start"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("avg_load"),
            F.max("value").alias("max_load"),
        )
    )
    return materialize_aggregate(
        window_stats,
        ["house_id", "window_start"],
        folder,
        every,
        by_day_of="window_start",
    )


def _prefilter_history(
    history: VersionedTable, probe_df: DataFrame, hash_key: Column
) -> DataFrame:
    """Return a superset of the history rows that match a row of ``probe_df`` on date and ``hash_key``.

    Only the partitions for the dates in ``probe_df`` are read. If its distinct keys are small enough to
    broadcast, a semi join also drops non-matching rows right after the scan.
    """
    if not history.exists():
        return history.read()
    days = probe_df.select(utc_date("measured_at").cast("string")).distinct().collect()
    pruned_history = history.read({day or "" for (day,) in days}.__contains__)
    probe_keys = probe_df.select(hash_key.alias("wanted")).distinct()
    if choose_join_strategy(probe_keys) != "broadcast":
        return pruned_history
    return pruned_history.join(
        F.broadcast(probe_keys), hash_key == F.col("wanted"), "semi"
    )


def deduplicate_readings(
    readings: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Deduplicate a stream of readings, regardless of how late the duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep a second copy of all readings in the state store
    and shuffle every duplicate. Instead, the sink serves as the state: each batch is deduplicated
    map-side, then anti-joined against only the stored readings with a matching hash.
    """
    dated_readings = filter_not_null(readings, *PLUG).select(
        *READING_KEY_COLUMNS, utc_date("measured_at").alias("day")
    )
    sink = VersionedTable(
        readings.sparkSession, f"{folder}/result", dated_readings.schema, "day"
    )
    is_duplicate = F.expr(
        " AND ".join(f"new.{name} <=> seen.{name}" for name in READING_KEY_COLUMNS)
    )

    def append_new_readings(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df.distinct()) as incoming:
            existing = _prefilter_history(
                sink, incoming, F.xxhash64(*READING_KEY_COLUMNS)
            )
            sink.append(
                incoming.alias("new").join(
                    existing.alias("seen"), is_duplicate, "anti"
                ),
                batch,
            )

    return LiveTable(
        for_each_batch(
            dated_readings, append_new_readings, f"{folder}/checkpoint", every
        ),
        sink,
    )


def _count_duplicates(readings: DataFrame) -> DataFrame:
    counts = readings.groupBy(*PLUG, "property", "measured_at", "value").count()
    return counts.withColumn("day", utc_date("measured_at"))


def _count_load_work_pairs(
    load_side: DataFrame, work_side: DataFrame, within_s: int, scratch: Scratch
) -> DataFrame:
    """Return distinct load/work pairs with their counts in ``copies``.

    Each work reading is joined to the loads in its own time bucket and the previous one.
    """

    def prepare_join_side(
        df: DataFrame, property_code: int, time_bucket: Column, *column_names: str
    ) -> DataFrame:
        filtered = df.filter(F.col("property") == property_code)
        return filtered.select(
            *PLUG, time_bucket, "measured_at", "value", "count"
        ).toDF(*PLUG, *column_names)

    current_bucket = floor_time("measured_at", within_s)
    candidate_buckets = F.explode(
        F.array(current_bucket, shift_time(current_bucket, -within_s))
    )
    loads = prepare_join_side(
        load_side, LOAD, current_bucket, "period", "load_at", "load_w", "loads"
    )
    works = prepare_join_side(
        work_side, WORK, candidate_buckets, "period", "work_at", "work_wh", "works"
    )
    return (
        salted_join(loads, works, [*PLUG, "period"], keep=scratch.materialize)
        .filter(
            micros_between("load_at", "work_at").between(
                0, within_s * MICROS_PER_SECOND
            )
        )
        .selectExpr(
            *PLUG, "load_at", "load_w", "work_at", "work_wh", "loads * works AS copies"
        )
    )


def pair_load_and_work(
    readings: DataFrame,
    folder: str,
    every: str | None = None,
    within_s: int = PAIR_WINDOW_S,
) -> LiveTable:
    """Join each load reading to the same plug's work readings taken up to ``within_s`` seconds later.

    A matching reading can arrive arbitrarily late, so a stream-stream join could never evict state.
    Instead, readings are appended to a history table partitioned by day, and each batch emits the pairs
    that include at least one new reading.
    """
    spark = readings.sparkSession
    valid_readings = filter_timestamped_readings(readings, LOAD, WORK).select(
        *PLUG, "property", "measured_at", "value"
    )
    history = VersionedTable(
        spark, f"{folder}/history", _count_duplicates(valid_readings).schema, "day"
    )
    sink = VersionedTable(spark, f"{folder}/result", _PAIRS_SCHEMA)
    hash_key = F.xxhash64(*PLUG, floor_time("measured_at", within_s))
    probe_times = F.explode(
        F.array(
            *(
                shift_time("measured_at", seconds)
                for seconds in (-within_s, 0, within_s)
            )
        )
    )

    def append_pairs(batch_df: DataFrame, batch: BatchId) -> None:
        with (
            cached(_count_duplicates(batch_df)) as incoming,
            cached(
                _prefilter_history(
                    history, incoming.withColumn("measured_at", probe_times), hash_key
                )
            ) as existing,
            Scratch(spark) as scratch,
        ):
            has_history = history.exists()
            combined = incoming.unionByName(existing) if has_history else incoming
            pairs = _count_load_work_pairs(incoming, combined, within_s, scratch)
            if has_history:
                pairs = pairs.unionByName(
                    _count_load_work_pairs(existing, incoming, within_s, scratch)
                )
            max_count = combined.agg(F.max("count")).first()[0] or 1
            expanded_pairs = repeat_rows(pairs, "copies", at_most=max_count**2)
            # Write the pairs first, so a retry cannot emit pairs from its own batch in the history table.
            sink.append(expanded_pairs.drop("copies", "copy_no"), batch)
            history.append(incoming, batch)

    return LiveTable(
        for_each_batch(valid_readings, append_pairs, f"{folder}/checkpoint", every),
        sink,
    )
