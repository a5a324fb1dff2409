"""Identify usage patterns by clustering plugs on their daily load shape."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.times import utc_hour
from plugtide.operators.readings import filter_timestamped_readings
from plugtide.schemas import LOAD, PLUG

HOURS = range(24)
NUM_CLUSTERS = 5
# If every centroid is within this distance of its cluster's mean, then no plug is closer to another
# cluster's mean than to its own by more than twice this distance.
CONVERGENCE_TOLERANCE = 0.0004

_MAX_REFINEMENT_ITERATIONS = 100
_SAME_SHAPE_TOLERANCE = 1e-12

Centroids = list[list[float]]


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute ``daily_wh`` and ``shape`` (each hour's share of that energy) for plugs with positive consumption."""
    hourly_means_sql = ", ".join(
        f"coalesce(avg(value) FILTER (WHERE hour = {hour}), 0)" for hour in HOURS
    )
    return (
        filter_timestamped_readings(readings, LOAD)
        .withColumn("hour", utc_hour("measured_at"))
        .groupBy(*PLUG)
        .agg(F.expr(f"array({hourly_means_sql})").alias("means"))
        .withColumn(
            "daily_wh", F.expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .filter("daily_wh > 0")
        .selectExpr(
            *PLUG, "daily_wh", "transform(means, mean -> mean / daily_wh) AS shape"
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> tuple[DataFrame, Centroids]:
    """Cluster materialized shapes. Return each plug's ``cluster`` and centroid ``distance``, and the centroids.

    MLlib's k-means may stop early or leave a cluster empty, so its result is checked and refined if
    necessary, reseeding an empty cluster with the shape farthest from its nearest centroid.
    """
    if shapes.isEmpty():
        return (
            shapes.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}).drop(
                "shape"
            ),
            [],
        )
    vectors = shapes.select(array_to_vector(shapes["shape"]).alias("features"))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=200, tol=CONVERGENCE_TOLERANCE / 4
    ).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        assignments = _assign_clusters(shapes, centroids)
        new_centroids = _compute_centroids(assignments)
        if len(new_centroids) < num_clusters:
            farthest_plug = (
                _assign_clusters(shapes, new_centroids)
                .orderBy(F.desc("distance"), *PLUG)
                .first()
            )
            if farthest_plug.distance > _SAME_SHAPE_TOLERANCE:
                centroids = [*new_centroids, farthest_plug.shape]
                continue
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= CONVERGENCE_TOLERANCE
        ):
            distance = F.get(
                _compute_centroid_distances(new_centroids), F.col("cluster")
            )
            return (
                assignments.withColumn("distance", distance).drop("shape"),
                new_centroids,
            )
        centroids = new_centroids
    raise RuntimeError(
        f"The clusters did not settle within {_MAX_REFINEMENT_ITERATIONS} further steps."
    )


def _compute_centroid_distances(centroids: Centroids) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs_sql = "zip_with(shape, centre, (a, b) -> (a - b) * (a - b))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    return F.expr(f"transform(array({centroids_sql}), centre -> {distance_sql})")


def _assign_clusters(shapes: DataFrame, centroids: Centroids) -> DataFrame:
    return shapes.withColumn(
        "distances", _compute_centroid_distances(centroids)
    ).selectExpr(
        *shapes.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
        "array_min(distances) AS distance",
    )


def _compute_centroids(assignments: DataFrame) -> Centroids:
    """Return the mean shape of each non-empty cluster, ordered by cluster id."""
    mean_shape = F.expr(f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})")
    return [
        centroid
        for _, centroid in sorted(
            assignments.groupBy("cluster").agg(mean_shape).collect()
        )
    ]
