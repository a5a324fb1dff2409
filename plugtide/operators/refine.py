"""Iterative estimation over each group's values.

Rows are first aggregated into a histogram of ``(keys, value, copies)``. Each iteration joins it with
the states of the unconverged groups and aggregates map-side, so groups can be of any size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.operators.skew import choose_join_strategy
from plugtide.scratch import Scratch, materialize


@dataclass(frozen=True)
class IterativeEstimator:
    """An iterative estimator whose state is a struct with a boolean convergence flag, ``settled``.

    ``start`` aggregates the rows' ``value`` into the initial state. In each iteration, ``totals``
    aggregates ``value`` and ``copies`` into a struct, given ``state``, and ``advance(state, totals)``
    returns the next state.

    If ``band`` is set, totals are computed per bucket of that expression and passed to ``advance`` as a
    sorted array. The number of buckets must be bounded, regardless of the number of values.
    """

    start: Column
    totals: Column
    advance: Callable[[Column, Column], Column]
    max_passes: int
    band: Column | None = None

    def totals_by_group(self, histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each group's ``state`` and aggregated ``totals`` for one iteration."""
        totals = self.totals.alias("totals")
        if self.band is None:
            return histogram.groupBy(*keys, "state").agg(totals)
        bucket_totals = histogram.groupBy(*keys, "state", self.band.alias("band")).agg(
            totals
        )
        return bucket_totals.groupBy(*keys, "state").agg(
            F.sort_array(F.collect_list("totals")).alias("totals")
        )


def iterate_until_converged(
    df: DataFrame, keys: Sequence[str], estimator: IterativeEstimator
) -> DataFrame:
    """Run the estimator on ``value`` and return each group's final ``state``. Keys must not be null."""
    keys = list(keys)
    next_state = estimator.advance(F.col("state"), F.col("totals")).alias("state")
    with Scratch(df.sparkSession) as scratch:
        histogram = scratch.materialize(
            df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
        )
        active, converged = (
            scratch.materialize(df.groupBy(keys).agg(estimator.start.alias("state"))),
            [],
        )
        # The set of active groups only shrinks, so the join strategy needs to be chosen only once.
        join_strategy = choose_join_strategy(active)
        for _ in range(estimator.max_passes):
            totals = estimator.totals_by_group(
                histogram.join(active.hint(join_strategy), keys), keys
            )
            states = scratch.materialize(totals.select(*keys, next_state))
            converged.append(states.filter("state.settled"))
            active = states.filter("NOT state.settled")
            if active.isEmpty():
                break
        return materialize(reduce(DataFrame.unionByName, converged, active))


def struct_of(**fields: Column | bool | float) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
