"""Exact percentiles and empirical distributions of groups too large for one task.

Spark's exact ``percentile`` holds a group's values in one task's memory, and a ranking window sorts
them in one task. Instead, equal values are counted map-side and the distinct values are split into narrow
buckets. Only a group's bucket totals go to a single task; each bucket is then ranked independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.operators.skew import repeat_rows

PERCENTS = (50, 90, 95, 99)

# Each bucket has a relative width of 0.1%. The logarithm of the smallest positive double is above -745.
_BUCKETS_PER_LOG_UNIT = 1000
_LOG_SHIFT = 746


def _band(value: Column) -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value`` and needs no pass over the data."""
    bucket = F.floor((F.log(F.abs(value)) + _LOG_SHIFT) * _BUCKETS_PER_LOG_UNIT)
    return F.when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the rank range of each distinct value per group. Values must be finite; keys may be null.

    A value occupies ranks ``below + 1`` through ``below + copies``, out of the group's ``n`` rows.
    """
    counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("_band", _band(F.col(value_col)))
    )
    group_window = Window.partitionBy(*keys).orderBy("_band")
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    preceding_frame = (Window.unboundedPreceding, -1)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    # A seed row holds the total count of all lower buckets. Its value is null, so it sorts first in its bucket.
    seeds = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("copies").alias("_size"))
        .select(
            *keys,
            "_band",
            F.coalesce(
                F.sum("_size").over(group_window.rowsBetween(*preceding_frame)),
                F.lit(0),
            ).alias("copies"),
            F.sum("_size").over(group_window.rowsBetween(*full_frame)).alias("n"),
        )
    )
    return (
        counts.unionByName(seeds, allowMissingColumns=True)
        .select(
            *keys,
            value_col,
            "copies",
            F.sum("copies")
            .over(bucket_window.rowsBetween(*preceding_frame))
            .alias("below"),
            F.max("n").over(bucket_window.rowsBetween(*preceding_frame)).alias("n"),
        )
        .filter(F.col(value_col).isNotNull())
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") < rank) & (rank <= F.expr("below + copies"))


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int] = PERCENTS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's row count ``n`` and linearly interpolated percentiles, named ``p50`` and so on.

    ``also`` adds aggregates over the group's distinct values and their counts (``copies``).
    """

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(_contains_rank(rank), F.col(value_col)))

    def interpolate_percentile(percent: int) -> Column:
        position = (F.col("n") - 1) * (percent / 100)
        lower = value_at_rank(F.floor(position) + 1)
        upper = value_at_rank(F.ceil(position) + 1)
        return (lower + (upper - lower) * (position % 1)).alias(f"p{percent}")

    return (
        value_ranks(df, keys, value_col)
        .groupBy(*keys, "n")
        .agg(*map(interpolate_percentile, percents), *also)
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's value at rank ``ceil(n / 2)``, without interpolation."""
    return (
        value_ranks(df, keys, value_col)
        .filter(_contains_rank(F.expr("(n + 1) div 2")))
        .select(*keys, value_col)
    )


def ecdf(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one empirical CDF point per input row: ``rank``, group size ``n`` and ``cdf = rank / n``.

    Tied values get consecutive ranks, so a plotted curve rises vertically at a tie.
    """
    rank = F.expr("below + copy_no")
    return repeat_rows(value_ranks(df, keys, value_col), "copies").select(
        *keys, rank.alias("rank"), value_col, (rank / F.col("n")).alias("cdf"), "n"
    )
