"""Detect days on which a plug deviates from its own baseline, which may indicate a fault or wasted energy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.times import utc_date
from plugtide.operators.load_curves import hourly_plug_load
from plugtide.operators.ranks import value_ranks
from plugtide.operators.refine import struct_of
from plugtide.operators.skew import lookup_join
from plugtide.schemas import PLUG
from plugtide.scratch import materialize

MIN_HOURS = 12
MIN_DAYS = 4
ANOMALY_THRESHOLD = 3.5

# Daily features, aggregated from hourly loads. An elevated standby load means the device was never switched off.
FEATURE_AGGREGATIONS = {"mean_load": F.avg, "peak_load": F.max, "standby_load": F.min}

# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the spread, so that minor fluctuations of a very stable plug are not flagged.
_MIN_RELATIVE_SPREAD = 0.1
_MIN_SPREADS = {"hours": 1.0} | dict.fromkeys(FEATURE_AGGREGATIONS, 2.0)


def compute_daily_plug_features(readings: DataFrame) -> DataFrame:
    """Compute the features and the number of reported ``hours`` for each plug and UTC day with load readings."""
    return (
        hourly_plug_load(readings)
        .repartition(*PLUG)
        .groupBy(*PLUG, utc_date("hour_start").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            *(
                agg_func("load_w").alias(name)
                for name, agg_func in FEATURE_AGGREGATIONS.items()
            ),
        )
    )


def score_days(
    daily_features: DataFrame, min_hours: int = MIN_HOURS, min_days: int = MIN_DAYS
) -> DataFrame:
    """Score each day by the robust z-score of its most anomalous feature.

    The result has the ``score``, the feature name (``trait``), and its ``observed`` and ``usual`` values.
    A plug's baseline is the median and median absolute deviation of each feature across its days,
    both of which are robust to outliers. ``hours`` is also a feature, so outages are detected.

    ``status`` is ``scored``; ``hours_only`` if the day has fewer than ``min_hours`` hours or the plug
    has fewer than ``min_days`` days with enough hours to compare loads; or ``too_few_days``, with a null score.
    """
    plug_window = Window.partitionBy(*PLUG)
    has_enough_hours = F.col("hours") >= min_hours
    status = (
        F.when(F.count("*").over(plug_window) < min_days, "too_few_days")
        .when(
            has_enough_hours
            & (F.count_if(has_enough_hours).over(plug_window) >= min_days),
            "scored",
        )
        .otherwise("hours_only")
    )
    observed = {
        feature: F.expr(f"if(status = 'scored', {feature}, NULL)")
        for feature in FEATURE_AGGREGATIONS
    }
    observed["hours"] = F.expr("if(status != 'too_few_days', double(hours), NULL)")

    def score_feature(feature: str) -> Column:
        median = F.col(f"usual_{feature}")
        abs_deviation = F.abs(observed[feature] - median)
        magnitude = (
            F.greatest(F.abs(median), F.abs("usual_mean_load"))
            if feature in FEATURE_AGGREGATIONS
            else median
        )
        spread = F.greatest(
            _MAD_TO_SIGMA * F.percentile(abs_deviation, 0.5).over(plug_window),
            _MIN_RELATIVE_SPREAD * magnitude + _MIN_SPREADS[feature],
        )
        feature_score = struct_of(
            score=abs_deviation / spread,
            trait=F.lit(feature),
            observed=observed[feature],
            usual=median,
        )
        return F.when(abs_deviation.isNotNull(), feature_score)

    medians = {
        f"usual_{feature}": F.percentile(value, 0.5).over(plug_window)
        for feature, value in observed.items()
    }
    return (
        daily_features.withColumn("status", status)
        .withColumns(medians)
        .withColumn("worst", F.greatest(*map(score_feature, observed)))
        .select(*PLUG, "day", "hours", "status", "worst.*")
    )


def rank_days(
    daily_scores: DataFrame, anomaly_threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank materialized scores across all plugs in descending order, with ties sharing a rank.

    Unscored days are kept, with a null rank.
    """
    scored = daily_scores.filter("score IS NOT NULL")
    unscored = daily_scores.filter("score IS NULL")
    ranks = value_ranks(scored, [], "score").selectExpr(
        "score", "n - below - copies + 1 AS rank"
    )
    ranked = lookup_join(scored, materialize(ranks), ["score"]).unionByName(
        unscored, allowMissingColumns=True
    )
    is_abnormal = F.coalesce(F.col("score") >= anomaly_threshold, F.lit(False))
    return ranked.select(
        "rank", *daily_scores.columns, is_abnormal.alias("is_abnormal")
    )
