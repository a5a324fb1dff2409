"""Model training jobs. Model artifacts and evaluation metrics are saved to a new ``output_dir``."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.models import abnormal_days, day_ahead, load_shapes, runtime, sensor_types
from plugtide.operators.experiments import parse_result_files, extract_valid_iterations
from plugtide.operators.load_curves import hourly_house_load
from plugtide.scratch import materialize
from plugtide.sources.filesystem import Folder

log = logging.getLogger(__name__)


def _save_metrics(
    spark: SparkSession, output_dir: str, name: str, metrics: dict | list
) -> None:
    metrics_json = json.dumps(metrics)
    Folder(spark, output_dir).publish_text(f"{name}.json", metrics_json)
    log.info("Saved %s/%s.json: %s", output_dir, name, metrics_json)


def cluster_plugs(
    readings: DataFrame, output_dir: str, num_clusters: int = load_shapes.NUM_CLUSTERS
) -> DataFrame:
    """Cluster the plugs by their daily load shape, saving ``centres.json``."""
    shapes = materialize(load_shapes.load_shapes(readings))
    assignments, centroids = load_shapes.cluster_shapes(shapes, num_clusters)
    _save_metrics(readings.sparkSession, output_dir, "centres", centroids)
    return assignments


def train_day_ahead(readings: DataFrame, output_dir: str) -> DataFrame:
    """Train on earlier days and forecast the latest day, saving ``model`` and ``errors.json``."""
    hourly_load = materialize(hourly_house_load(readings))
    examples = materialize(day_ahead.build_day_ahead_examples(hourly_load))
    model = None if examples.isEmpty() else day_ahead.fit_day_ahead(examples)
    if model:
        model.save(f"{output_dir}/model")
    forecast = day_ahead.forecast_test_day(examples, model)
    errors = day_ahead.compute_forecast_errors(forecast).first().asDict()
    _save_metrics(readings.sparkSession, output_dir, "errors", errors)
    return forecast


def train_sensor_classifier(readings: DataFrame, output_dir: str) -> DataFrame:
    """Name the held-out and unlabelled readings, saving ``model`` and ``accuracy.json``."""
    spark = readings.sparkSession
    examples = sensor_types.assign_train_test_split(readings)
    is_training = F.col("role") == "train"
    fitted = sensor_types.fit_classifier(examples.filter(is_training))
    fitted.write.parquet(f"{output_dir}/model")
    model = spark.read.schema(fitted.schema).parquet(f"{output_dir}/model")
    predictions = materialize(
        sensor_types.classify(examples.filter(~is_training), model)
    )
    _save_metrics(
        spark,
        output_dir,
        "accuracy",
        sensor_types.accuracy(predictions).first().asDict(),
    )
    return predictions


def train_runtime_model(result_files: DataFrame, output_dir: str) -> DataFrame:
    """Fit iteration time to the experiments' settings, saving ``coefficients.json``."""
    mean_runtimes = materialize(
        runtime.compute_mean_runtimes(
            extract_valid_iterations(parse_result_files(result_files))
        )
    )
    model = runtime.fit_runtime(mean_runtimes)
    _save_metrics(
        result_files.sparkSession, output_dir, "coefficients", model._asdict()
    )
    return runtime.with_fitted_time(mean_runtimes, model)


def rank_abnormal_days(readings: DataFrame) -> DataFrame:
    """Score each plug's days against its own baseline, and rank all days by anomaly score."""
    scored = abnormal_days.score_days(
        abnormal_days.compute_daily_plug_features(readings)
    )
    return abnormal_days.rank_days(materialize(scored))
