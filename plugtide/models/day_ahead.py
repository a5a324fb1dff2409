"""Day-ahead forecasting of hourly house load, using a single linear regression for all houses."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.times import utc_date, utc_hour

FEATURES = ("same_hour_median", "same_hour_mean", "baseline_load")


def build_day_ahead_examples(hourly_loads: DataFrame) -> DataFrame:
    """Add features to the hourly loads and flag the latest day's rows with ``is_test``.

    Features come from the house's loads at the same hour on earlier days and its mean load before
    the test day, so there is no test data leakage. Houses with no load before the test day are dropped.
    """
    day = utc_date("hour_start")
    history_window = (
        Window.partitionBy("house_id", utc_hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.avg(F.when(~F.col("is_test"), F.col("actual_load")))
    same_hour_aggs = {
        "median": F.percentile("actual_load", 0.5),
        "mean": F.avg("actual_load"),
    }
    return (
        hourly_loads.select(
            "house_id",
            "hour_start",
            F.col("load_w").alias("actual_load"),
            (day == hourly_loads.select(F.max(day)).scalar()).alias("is_test"),
        )
        .withColumn("baseline_load", baseline.over(Window.partitionBy("house_id")))
        .filter("baseline_load IS NOT NULL")
        .select(
            "*",
            F.count("*").over(history_window).alias("history_days"),
            *(
                F.coalesce(agg_expr.over(history_window), "baseline_load").alias(
                    f"same_hour_{name}"
                )
                for name, agg_expr in same_hour_aggs.items()
            ),
        )
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*FEATURES)))


def fit_day_ahead(examples: DataFrame) -> LinearRegressionModel:
    """Fit the model to the hours before the test day, in one pass.

    Examples with more history get higher weights, since the forecast hours have the most history.
    Dividing the weight by the same-hour median's error makes squared loss approximate absolute loss,
    so that neither a spike nor a single large house dominates the coefficients.
    """
    error_scale_sql = (
        "abs(actual_load - same_hour_median) + 0.1 * abs(baseline_load) + 1"
    )
    weight = F.expr(f"(pow(history_days, 2) + 0.01) / ({error_scale_sql})")
    train_df = _with_features(examples.filter("NOT is_test")).withColumn(
        "weight", weight
    )
    # A small ridge penalty keeps the equations solvable when features are collinear, as on short histories.
    return LinearRegression(
        labelCol="actual_load",
        predictionCol="predicted_load",
        weightCol="weight",
        regParam=1e-3,
        solver="normal",
    ).fit(train_df)


def forecast_test_day(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Forecast the hourly loads of the test day, falling back to the baseline if there is no model."""
    test_df = _with_features(examples.filter("is_test"))
    predictions = (
        model.transform(test_df)
        if model
        else test_df.withColumn("predicted_load", test_df.baseline_load)
    )
    return predictions.select(
        "house_id", "hour_start", "actual_load", "baseline_load", "predicted_load"
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline."""
    return forecast.selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted_load - actual_load)) AS model_mae",
        "avg(abs(baseline_load - actual_load)) AS baseline_mae",
    )
