"""Skew-resistant window operations on ordered series of any length.

A window partitioned only by the series key would sort a hot key in a single task. Instead, each
series is split into *slices*: ranges of its order column, such as an hour or a block of offsets.
Slices are processed in parallel, and only one or two rows per slice enter the per-series step that
propagates state across slice boundaries. The caller passes the slice as an expression that is
non-decreasing in the order column; results do not depend on the slice width.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plugtide.functions.times import MICROS_PER_SECOND, micros_between
from plugtide.operators.skew import broadcast_if_small


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row. ``order`` must have no ties."""
    return _with_adjacent_row(rows, keys, order, slice_of, columns, "previous")


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the following row. ``order`` must have no ties."""
    return _with_adjacent_row(rows, keys, order, slice_of, columns, "next")


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_of: Column,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the adjacent row, seeding each slice with its neighbour's boundary row to shuffle rows only once."""
    edge_agg, sort_fn = {
        "previous": (F.max_by, F.asc_nulls_first),
        "next": (F.min_by, F.desc_nulls_first),
    }[output_col]
    rows = rows.withColumn("_slice", slice_of)
    slice_keys = [*keys, "_slice"]
    series_window = Window.partitionBy(*keys).orderBy(sort_fn("_slice"))
    slice_window = Window.partitionBy(*slice_keys).orderBy(sort_fn(order))
    # Seed rows have a null order column, so they sort first within their slice.
    seeds = (
        rows.groupBy(slice_keys)
        .agg(
            F.struct(
                *(edge_agg(column, order).alias(column) for column in columns)
            ).alias(output_col)
        )
        .withColumn(output_col, F.lag(output_col).over(series_window))
    )
    return (
        _union_by_name(rows.withColumn(output_col, F.struct(*columns)), seeds)
        .withColumn(output_col, F.lag(output_col).over(slice_window))
        .filter(F.isnotnull(order))
        .drop("_slice")
    )


def _lane(order: str, slice_window: WindowSpec) -> Column:
    """Return a partition key: null for a slice's first and last rows, to colocate them, else ``_slice``."""
    is_interior = (
        F.lag(order).over(slice_window).isNotNull()
        & F.lead(order).over(slice_window).isNotNull()
    )
    return F.when(is_interior, F.col("_slice"))


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_of: Column,
    aggregates: Mapping[str, Column],
    few_probes: bool = False,
) -> DataFrame:
    """As-of join each probe row to the aggregates of the events at or before it in the same series.

    Each aggregate is named after the event column it reads and must support re-aggregating its own
    results, as ``max``, ``min`` and ``max_by`` do. It is null where no event precedes the probe.
    With ``few_probes``, events in slices without a probe are pre-aggregated but never shuffled.
    """
    slice_keys = [*keys, "_slice"]
    probes = probes.withColumns({"_slice": slice_of, "_probe": F.lit(True)})
    events = events.select(*keys, order, *aggregates, slice_of.alias("_slice"))

    def running_aggregates(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    # A seed row aggregates all earlier slices. Its order column is null, so it sorts first within its slice.
    seeds = (
        _union_by_name(events, probes.select(*slice_keys, "_probe"))
        .groupBy(*slice_keys)
        .agg(
            F.max("_probe").alias("_probed"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        .withColumns(
            running_aggregates(Window.partitionBy(*keys).orderBy("_slice"), -1)
        )
        .filter("_probed")
        .drop("_probed")
    )
    if few_probes:
        events = events.join(
            broadcast_if_small(probes.select(*slice_keys)), slice_keys, "semi"
        )
    return (
        _union_by_name(_union_by_name(probes, events), seeds)
        .withColumns(
            running_aggregates(
                Window.partitionBy(*slice_keys).orderBy(order, "_probe"), 0
            )
        )
        .filter("_probe")
        .drop("_slice", "_probe")
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_of: Column,
    label_col: str,
    max_gap_s: int | None = None,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Group consecutive rows with equal ``label_col``, at most ``max_gap_s`` apart, into runs.

    Returns the keys, the label, ``started_at``, ``ended_at``, ``readings`` and the measures. ``measures``
    maps input columns to aggregate functions, such as ``F.sum``. ``time_col`` must have no ties.
    """
    agg_fns = {
        "started_at": F.min,
        "ended_at": F.max,
        "readings": F.sum,
        **(measures or {}),
    }

    def merge_runs(runs: DataFrame, partition_col: str, can_merge: Column) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("started_at")
        continues_run = can_merge & (F.lag(label_col).over(window) == F.col(label_col))
        if max_gap_s is not None:
            gap_micros = micros_between(F.lag("ended_at").over(window), "started_at")
            continues_run &= gap_micros <= max_gap_s * MICROS_PER_SECOND
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            runs.withColumn("_starts", F.when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_starts").over(running_window))
            .groupBy(*keys, partition_col, "_run", label_col)
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        )

    single_row_runs = rows.withColumns(
        {
            "_slice": slice_of,
            "started_at": rows[time_col],
            "ended_at": rows[time_col],
            "readings": F.lit(1),
        }
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_run")
    slice_runs = merge_runs(single_row_runs, "_slice", F.lit(True)).withColumn(
        "_lane", _lane("_run", slice_window)
    )
    # Only the first run in a slice can continue a run from an earlier slice.
    return merge_runs(slice_runs, "_lane", F.col("_run") == 1).select(
        *keys, label_col, *agg_fns
    )
