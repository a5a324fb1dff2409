"""A model of iteration time, for sizing the next run: a + b/executors + c*maps + d*reduces."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.operators.experiments import SETTING_LABEL_PREFIXES

_REGRESSION_TERMS = ("1D / executors", "double(maps)", "double(reduces)")


class RuntimeModel(NamedTuple):
    """The four regression coefficients, in seconds."""

    fixed_s: float
    parallel_s: float
    per_map_s: float
    per_reduce_s: float


def compute_mean_runtimes(iterations: DataFrame) -> DataFrame:
    """Compute the iteration count and mean runtime per setting, which is sufficient for least squares."""
    return iterations.groupBy(*SETTING_LABEL_PREFIXES).agg(
        F.count("*").alias("n_iters"), F.avg("iter_total_s").alias("mean_s")
    )


def fit_runtime(mean_runtimes: DataFrame) -> RuntimeModel:
    """Fit ordinary least squares over all iterations, using the materialized output of ``compute_mean_runtimes``.

    Spark aggregates the three normal equations and NumPy solves them. Experiments often produce
    constant or collinear features; MLlib then falls back to an inexact solver, whereas the
    pseudo-inverse still gives the exact fitted values.
    """
    columns = (*_REGRESSION_TERMS, "mean_s")
    # Clamping makes the mean of a constant column exact, so that its deviations are all zero.
    weighted_mean_sql = (
        "least(greatest(sum(n_iters * {0}) / sum(n_iters), min({0})), max({0}))"
    )
    means = mean_runtimes.selectExpr(*map(weighted_mean_sql.format, columns)).first()
    if means[0] is None:
        return RuntimeModel(0.0, 0.0, 0.0, 0.0)

    centred_columns = [
        f"({column} - ({mean!r}D))" for column, mean in zip(columns, means)
    ]
    cross_products = [
        f"sum(n_iters * {left} * {right})"
        for left in centred_columns[:-1]
        for right in centred_columns
    ]
    normal_equations = np.reshape(
        mean_runtimes.selectExpr(*cross_products).first(),
        (len(_REGRESSION_TERMS), len(columns)),
    )
    scale = np.sqrt(np.diag(normal_equations))
    scale[scale == 0] = 1
    pseudo_inverse = np.linalg.pinv(
        normal_equations[:, :-1] / np.outer(scale, scale), rcond=1e-12, hermitian=True
    )
    slopes = pseudo_inverse @ (normal_equations[:, -1] / scale) / scale
    return RuntimeModel(float(means[-1] - slopes @ means[:-1]), *slopes.tolist())


def with_fitted_time(settings: DataFrame, model: RuntimeModel) -> DataFrame:
    """Add ``fitted_s``, the predicted runtime for each row's maps, reduces and executors."""
    terms = (F.expr(term) * slope for term, slope in zip(_REGRESSION_TERMS, model[1:]))
    return settings.withColumn("fitted_s", sum(terms, F.lit(model.fixed_s)))
