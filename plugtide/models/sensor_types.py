"""Predict the sensor type of unlabelled readings from their value and units.

The classifier is a lookup table of the most frequent type in each (units, value bin) cell, at several
bin widths. Prediction uses the narrowest cell with enough training rows, falling back to the most
frequent type for the reading's units, then to the most frequent type overall. Training counts rows in
a single pass and places no limit on the cardinality of types or units.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.numbers import is_finite
from plugtide.functions.times import utc_minute
from plugtide.operators.readings import with_event_time
from plugtide.operators.skew import broadcast_if_small

# Bins per unit of asinh(value), which is linear near zero and logarithmic far from it.
BIN_DENSITIES = (16, 2)
MIN_BIN_READINGS = 3
TEST_INTERVAL_MINUTES = 5


def assign_train_test_split(readings: DataFrame) -> DataFrame:
    """Assign each valid reading a ``role``: ``unlabelled``, ``test`` (held out) or ``train``."""
    split = (
        F.when(F.isnull("sensor_type"), "unlabelled")
        .when(utc_minute("measured_at") % TEST_INTERVAL_MINUTES == 0, "test")
        .otherwise("train")
    )
    valid_readings = with_event_time(readings.filter(is_finite("value")))
    return valid_readings.select(
        "device_id", "ts", "value", "units", "sensor_type", split.alias("role")
    )


def _cells() -> list[Column]:
    """Return a reading's cell keys, narrowest first. Keys are structs so that null units compare equal."""
    value, units = F.col("value"), F.col("units")
    scaled_value = F.signum(value) * F.asinh(F.least(F.abs(value), F.lit(1e150)))
    null_bin = F.lit(None).cast("bigint")
    null_units = F.lit(None).cast("string")
    binned = [(units, F.floor(scaled_value * density)) for density in BIN_DENSITIES]
    return [
        F.struct(
            F.lit(level).alias("level"),
            cell_units.alias("units"),
            cell_bin.alias("bin"),
        )
        for level, (cell_units, cell_bin) in enumerate(
            [*binned, (units, null_bin), (null_units, null_bin)]
        )
    ]


def fit_classifier(training: DataFrame) -> DataFrame:
    """Build the model table mapping each ``cell`` to its ``predicted_type``, breaking ties by ascending name."""
    return (
        training.select(F.explode(F.array(*_cells())).alias("cell"), "sensor_type")
        .groupBy("cell", "sensor_type")
        .agg(F.count("*").alias("votes"))
        .groupBy("cell")
        .agg(
            F.expr("min(struct(-votes, sensor_type)).sensor_type").alias(
                "predicted_type"
            ),
            F.sum("votes").alias("readings"),
        )
        .filter(f"cell.bin IS NULL OR readings >= {MIN_BIN_READINGS}")
    )


def classify(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` from a stored model table; null only if the model is empty."""
    cell_predictions = broadcast_if_small(model.select("cell", "predicted_type"))
    *cells, global_cell = _cells()
    fallback_type = (
        model.filter(F.col("cell") == global_cell).select("predicted_type").scalar()
    )
    scored, prediction_cols = readings, []
    for level, cell in enumerate(cells):
        prediction_cols.append(f"_guess{level}")
        lookup = cell_predictions.toDF(f"_cell{level}", prediction_cols[-1])
        scored = scored.join(lookup, cell == F.col(f"_cell{level}"), "left")
    return scored.select(
        *readings.columns,
        F.coalesce(*prediction_cols, fallback_type).alias("predicted_type"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test row count and the fraction classified correctly."""
    return predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(double(predicted_type <=> sensor_type)) AS accuracy",
    )
