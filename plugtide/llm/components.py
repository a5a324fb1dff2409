"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.scratch import Scratch, materialize
from plugtide.session import SKEW_JOIN_DEFAULTS, overridden


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the graph with edges ``(a, b)``.

    The root is the smallest node in its component. Convergence takes O(log^2 n) steps at worst.
    No step increases the edge count or collects a node's neighbours: minima are aggregated
    map-side, and adaptive query execution splits the skewed joins of high-degree nodes.
    """
    spark = pairs.sparkSession
    with Scratch(spark) as scratch, overridden(spark, SKEW_JOIN_DEFAULTS):
        edges = pairs.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )
        edges = scratch.materialize(edges.filter(F.col("node") != F.col("parent")))
        steps, unchanged_steps = (_large_star, _small_star), 0
        while unchanged_steps < len(steps):
            least = scratch.materialize(
                edges.groupBy("node").agg(F.min("parent").alias("least"))
            )
            updated_edges = steps[0](
                edges.select("node", "parent"), least.hint("merge")
            )
            edges = scratch.materialize(
                updated_edges.groupBy("node", "parent").agg(
                    F.max("moved").alias("moved")
                )
            )
            unchanged_steps = (
                0 if edges.agg(F.max("moved")).first()[0] else unchanged_steps + 1
            )
            steps = steps[::-1]
        return materialize(edges.select("node", F.col("parent").alias("root")))


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(least.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_changed = F.col("parent") != F.col("least")
    return edges.join(least, "node").select(
        F.when(is_changed, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("parent"),
        is_changed.alias("moved"),
    )
