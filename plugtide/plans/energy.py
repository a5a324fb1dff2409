"""Energy analysis jobs: full batch runs and incremental daily refreshes."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.functions.times import utc_date
from plugtide.operators import energy
from plugtide.operators.readings import filter_finite_readings
from plugtide.schemas import LOAD, PLUG, WORK
from plugtide.scratch import materialize
from plugtide.sources.results import write_result
from plugtide.sources.store import read_shards
from plugtide.sources.tables import BatchId, VersionedTable

PLUG_LOAD_TABLE = "avg_load_per_plug"
HOUSE_WORK_TABLE = "total_work_per_house"


def analyze_energy(
    spark: SparkSession,
    source: str,
    shards: str | Sequence[str],
    output: str,
    mode: str = "append",
) -> DataFrame:
    """Write the energy tables for ``shards``, which may be a comma-separated string."""
    return write_energy_tables(read_shards(spark, source, shards), output, mode)


def write_energy_tables(
    readings: DataFrame, output: str, mode: str = "append"
) -> DataFrame:
    """Write the mean load per plug and the work per house, and return the run's summary row.

    The readings are scanned once for all three results.
    """
    totals = materialize(energy.aggregate_plug_totals(readings))
    write_result(energy.mean_load_per_plug(totals), output, PLUG_LOAD_TABLE, mode)
    write_result(
        energy.house_work(totals).drop("plugs"), output, HOUSE_WORK_TABLE, mode
    )
    return energy.summarize_energy(totals)


def refresh_energy(
    readings: DataFrame, path: str, before: date | None = None
) -> DataFrame:
    """Merge unprocessed days into the per-plug table at ``path``, oldest first, and return the table.

    Each increment holds the readings stored on one UTC date. It is merged only once, so pass ``before``
    to exclude a day that is still receiving data. Processed days are recorded in the same commit as
    their totals, and are filtered out of later scans.
    """
    increments = filter_finite_readings(readings, LOAD, WORK).withColumn(
        "day", utc_date("stored_at")
    )
    table = VersionedTable(
        readings.sparkSession,
        path,
        energy.aggregate_plug_totals(increments, "day").schema,
    )

    stored_at = F.col("stored_at")
    for start_date, end_date in _contiguous_date_ranges(
        [date.fromisoformat(day) for day in table.writers()]
    ):
        outside_range = (stored_at < _midnight(start_date)) | (
            stored_at >= _midnight(end_date + timedelta(1))
        )
        increments = increments.filter(outside_range)
    if before:
        increments = increments.filter(stored_at < _midnight(before))

    pending = materialize(
        energy.aggregate_plug_totals(increments, "day"), partition_by="day"
    )
    for (day,) in sorted(pending.select("day").distinct().collect()):
        combined = table.read().unionByName(pending.filter(F.col("day") == day))
        table.replace(
            energy.merge_totals(combined, F.max("day").alias("day")),
            BatchId(day.isoformat()),
        )
    return energy.format_energy_table(table.read()).selectExpr(
        *PLUG,
        "load_count",
        "work_count",
        "avg_load",
        "work_delta",
        "day AS last_increment"
    )


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def _contiguous_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Group sorted dates into inclusive ``(start, end)`` ranges of consecutive days."""
    day_set = set(days)
    start_dates = [day for day in days if day - timedelta(1) not in day_set]
    end_dates = [day for day in days if day + timedelta(1) not in day_set]
    return list(zip(start_dates, end_dates))
