"""Iteratively estimate the baseline levels of plugs and sensors from their readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.evaluation import let
from plugtide.functions.numbers import finite_or_null
from plugtide.operators.readings import filter_finite_readings, sensor_values
from plugtide.operators.refine import (
    IterativeEstimator,
    iterate_until_converged,
    struct_of,
)
from plugtide.schemas import LOAD, PLUG

# Floating-point sums vary slightly with summation order. A value within this relative tolerance
# of a threshold is treated as equal to it, so that ties do not depend on partitioning.
_TIE_TOLERANCE = 1e-12
# Squaring a double overflows above 1e154 and underflows below 1e-162. Distances are summed
# at three scales, and the one that suits their range is used.
_SCALE_FACTORS = {"huge": 2.0**-600, "plain": 1.0, "tiny": 2.0**600}
_UNSCALED_RANGE = (1e-120, 1e120)
# The first band extends this fraction of a plug's range from the threshold, and each subsequent band
# 1% further. This limits a plug to 1,400 bands on each side.
_NEAREST_BAND, _BAND_GROWTH = 1e-6, 1.01


def estimate_power_states(readings: DataFrame, max_splits: int = 20) -> DataFrame:
    """Estimate each plug's standby and running load by k-means (k=2) on its readings.

    Readings above a threshold are *on*. The threshold starts at the mean and moves to the midpoint
    of the two cluster means, until no reading changes cluster.

    Each pass aggregates the readings into bands (histogram bins) that get narrower toward the threshold.
    Further splits are computed exactly from the band totals, so a new pass over the data is only needed
    when the threshold falls within a band's range of readings.
    """
    value = F.col("value")
    frequency = F.col("copies")
    state = F.col("state")
    downscale_factor = _SCALE_FACTORS["huge"]
    null_double = F.lit(None).cast("double")
    mean = F.coalesce(
        finite_or_null(F.avg(value)), F.avg(value * downscale_factor) / downscale_factor
    )
    initial_state = struct_of(
        readings=F.count("*"),
        on_readings=F.lit(0).cast("bigint"),
        standby_load=null_double,
        on_load=null_double,
        threshold=_add_tie_tolerance(mean, F.min(value), F.max(value)),
        lo=F.min(value),
        hi=F.max(value),
        splits_left=max_splits,
        settled=False,
    )
    relative_distance = F.try_divide(
        F.abs(value / 2 - state["threshold"] / 2), state["hi"] / 2 - state["lo"] / 2
    )
    band_offset = F.floor(
        F.log(
            _BAND_GROWTH,
            F.greatest(
                F.least(relative_distance, F.lit(1.0)) / _NEAREST_BAND, F.lit(1.0)
            ),
        )
    )
    band_index = F.when(_is_on(value, state), band_offset).otherwise(-1 - band_offset)
    totals = struct_of(
        lo=F.min(value),
        hi=F.max(value),
        copies=F.sum(frequency),
        plain=F.sum(value * frequency),
        huge=F.sum(value * downscale_factor * frequency),
    )

    def update_state(state: Column, bands: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(max_splits)),
            state,
            lambda state, _: _run_two_means_step(state, bands),
        )

    states = iterate_until_converged(
        filter_finite_readings(readings, LOAD),
        PLUG,
        IterativeEstimator(initial_state, totals, update_state, max_splits, band_index),
    )
    return states.select(
        *PLUG,
        "state.readings",
        "state.on_readings",
        "state.standby_load",
        "state.on_load",
    )


def _add_tie_tolerance(threshold: Column, lo: Column, hi: Column) -> Column:
    return threshold + F.least(
        _TIE_TOLERANCE * F.greatest(-lo, hi), _TIE_TOLERANCE**0.5 * (hi - lo)
    )


def _is_on(value: Column, state: Column) -> Column:
    return (value > state["lo"]) & (
        (value > state["threshold"]) | (value == state["hi"])
    )


def _run_two_means_step(state: Column, bands: Column) -> Column:
    """Run one k-means iteration. The state is unchanged if it has converged or its threshold lies within a band."""
    lo, hi = state["lo"], state["hi"]

    def sum_array(values: Column, data_type: str = "double") -> Column:
        return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)

    def compute_mean(cluster_bands: Column) -> Column:
        unscaled_mean, scaled_mean = (
            F.try_divide(
                sum_array(cluster_bands[name]), sum_array(cluster_bands["copies"])
            )
            for name in ("plain", "huge")
        )
        return F.coalesce(
            finite_or_null(unscaled_mean), scaled_mean / _SCALE_FACTORS["huge"]
        )

    def build_next_state(cluster_stats: Column) -> Column:
        return struct_of(
            readings=state["readings"],
            on_readings=cluster_stats["on_readings"],
            standby_load=F.when(lo == hi, lo).otherwise(cluster_stats["off"]),
            on_load=cluster_stats["on"],
            threshold=_add_tie_tolerance(
                cluster_stats["off"] / 2 + cluster_stats["on"] / 2, lo, hi
            ),
            lo=lo,
            hi=hi,
            splits_left=state["splits_left"] - 1,
            settled=(cluster_stats["on_readings"] == state["on_readings"])
            | (state["splits_left"] == 1),
        )

    def apply_split(off_bands: Column) -> Column:
        on_bands = F.slice(bands, F.size(off_bands) + 1, F.size(bands))
        cluster_stats = struct_of(
            on_readings=sum_array(on_bands["copies"], "bigint"),
            off=compute_mean(off_bands),
            on=compute_mean(on_bands),
        )
        return F.when(_is_on(F.array_max(off_bands["hi"]), state), state).otherwise(
            let(cluster_stats, build_next_state)
        )

    off_bands = F.filter(bands, lambda band: ~_is_on(band["lo"], state))
    return F.when(state["settled"], state).otherwise(let(off_bands, apply_split))


def compute_sigma_clipped_baselines(
    readings: DataFrame, sigmas: float = 3.0, max_clips: int = 10
) -> DataFrame:
    """Compute each sensor type's baseline and range, removing outliers by iterative sigma clipping.

    Sums are centred on the median, which is robust to outliers. An extreme value could shift the mean
    so far that the variance of the remaining values would be lost to rounding error.
    """
    value = F.col("value")
    frequency = F.col("copies")
    state = F.col("state")
    # Halve both sides, because the difference between two doubles can overflow.
    is_inlier = (
        F.abs(value / 2 - state["mean_value"] / 2)
        <= sigmas * (1 + _TIE_TOLERANCE) / 2 * state["stddev_value"]
    )
    inlier_value = F.when(value.between(state["lo"], state["hi"]) & is_inlier, value)

    def compute_moments(scale: float) -> Column:
        offset = inlier_value * scale - state["median"] * scale
        return struct_of(
            scale=scale,
            offsets=F.sum(offset * frequency),
            squares=F.sum(offset * offset * frequency),
        )

    totals = struct_of(
        kept=F.sum(F.when(inlier_value.isNotNull(), frequency)),
        lo=F.min(inlier_value),
        hi=F.max(inlier_value),
        **{name: compute_moments(scale) for name, scale in _SCALE_FACTORS.items()},
    )

    def update_state(state: Column, totals: Column) -> Column:
        value_range = totals["hi"] - totals["lo"]
        count = totals["kept"]
        moments = (
            F.when(value_range.between(*_UNSCALED_RANGE), totals["plain"])
            .when(value_range > 1, totals["huge"])
            .otherwise(totals["tiny"])
        )
        scale = moments["scale"]
        mean_offset = moments["offsets"] / count
        variance = F.greatest(
            moments["squares"] / count - mean_offset * mean_offset, F.lit(0.0)
        )
        has_clipped = count < state["kept"]
        return struct_of(
            readings=state["readings"],
            kept=count,
            rounds=state["rounds"] + has_clipped.cast("int"),
            mean_value=F.when(value_range == 0, totals["lo"]).otherwise(
                (state["median"] * scale + mean_offset) / scale
            ),
            stddev_value=F.when(value_range == 0, 0.0).otherwise(
                F.sqrt(variance) / scale
            ),
            lo=totals["lo"],
            hi=totals["hi"],
            median=state["median"],
            settled=(value_range == 0)
            | (~has_clipped & (state["stddev_value"] < float("inf"))),
        )

    # With an infinite standard deviation, the first pass clips nothing and only computes the statistics.
    initial_state = struct_of(
        readings=F.count("*"),
        kept=F.count("*"),
        rounds=0,
        mean_value=0.0,
        stddev_value=float("inf"),
        lo=F.min(value),
        hi=F.max(value),
        median=F.percentile_approx(value, 0.5, 100),
        settled=False,
    )
    states = iterate_until_converged(
        sensor_values(readings),
        ["sensor_type"],
        IterativeEstimator(initial_state, totals, update_state, max_clips + 1),
    )
    return states.select("sensor_type", "state.*").drop("median", "settled")
