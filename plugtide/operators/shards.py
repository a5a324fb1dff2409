"""Shard naming, assignment, selection and document counts."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.text import split_names

SHARD_PREFIX = "readings_shard"
SHARD_COUNT = 5
UNSHARDED = "readings"


def shard_names(
    names: str | Iterable[str] | None = None,
    count: int = SHARD_COUNT,
    prefix: str = SHARD_PREFIX,
) -> tuple[str, ...]:
    """Return ``names`` if given, else ``count`` numbered names, or the unsharded name if ``count <= 1``."""
    numbered_names = [f"{prefix}{number}" for number in range(1, count + 1)]
    return tuple(split_names(names) or (numbered_names if count > 1 else [UNSHARDED]))


DEFAULT_SHARDS = shard_names()


def assign_shard(
    documents: DataFrame, shards: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Assign ``shard`` by hashing ``doc_id``, which is uniform for any content and stable across retries."""
    shard_index = F.pmod(F.xxhash64("doc_id"), F.lit(len(shards))).cast("int")
    return documents.withColumn("shard", F.get(F.lit(list(shards)), shard_index))


def select_shards(
    df: DataFrame, shards: str | Iterable[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Select the given shards in a single scan, emitting each row as many times as its shard is listed."""
    occurrences = Counter(split_names(shards))
    selected = df.filter(F.col("shard").isin(list(occurrences)))
    if max(occurrences.values(), default=1) == 1:
        return selected
    repeat_counts = F.map_from_arrays(
        F.lit(list(occurrences)), F.lit(list(occurrences.values()))
    )
    return selected.withColumn(
        "shard", F.explode(F.array_repeat("shard", repeat_counts[F.col("shard")]))
    )


def union_shards(shard_dfs: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Union ``(name, DataFrame)`` pairs into one table with a ``shard`` column, keeping duplicates."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("shard", F.lit(name)) for name, df in shard_dfs),
    )


def count_shards(documents: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Count the documents per shard, reporting 0 for expected shards that are empty."""
    expected_shard = F.explode(F.lit(list(expected)).cast("array<string>")).alias(
        "shard"
    )
    zeros = documents.sparkSession.range(1, numPartitions=1).select(
        expected_shard, F.lit(0).alias("rows")
    )
    ones = documents.select("shard", F.lit(1).alias("rows"))
    return (
        ones.unionByName(zeros).groupBy("shard").agg(F.sum("rows").alias("documents"))
    )


def filter_by_shard_prefix(
    documents: DataFrame, prefix: str = SHARD_PREFIX
) -> DataFrame:
    """Return the rows whose shard name starts with ``prefix``."""
    return documents.filter(F.col("shard").startswith(prefix))


def shard_distribution(
    documents: DataFrame, expected: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Return each shard's document count and share of the total."""
    total = documents.select(F.count("*")).scalar()
    return count_shards(documents, expected).withColumn(
        "share", F.try_divide("documents", total)
    )


def reconcile_shards(
    source: DataFrame, target: DataFrame, expected: Sequence[str] = DEFAULT_SHARDS
) -> DataFrame:
    """Compare source and target document counts and return a ``status`` for each shard."""
    status = """CASE WHEN target_count = 0 THEN 'missing'
                     WHEN source_count = 0 THEN 'unexpected'
                     WHEN target_count < source_count THEN 'short'
                     WHEN target_count > source_count THEN 'excess'
                     ELSE 'ok' END"""
    return (
        count_shards(source, expected)
        .toDF("shard", "source_count")
        .join(count_shards(target).toDF("shard", "target_count"), "shard", "full")
        .fillna(0)
        .withColumn("status", F.expr(status))
    )
