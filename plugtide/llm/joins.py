"""Helpers for joining computed results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.operators.skew import broadcast_if_small, get_shuffle_partitions


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join ``facts`` to a lookup table with one row per key, salting the key to handle skew.

    The salt is a hash of the ``spread_by`` column. Each lookup row is replicated only for the
    salts that occur with its key, so rare keys are not replicated unnecessarily.
    """
    salted = facts.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(facts)))
    )
    replicated_lookup = (
        salted.select(join_key, "salt").distinct().join(lookup.hint("merge"), join_key)
    )
    return salted.join(replicated_lookup.hint("merge"), [join_key, "salt"]).drop("salt")


def filter_by_keys(
    df: DataFrame, join_keys: Sequence[Column], keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep the rows whose ``join_keys`` are (``semi``) or are not (``anti``) present in ``keys_df``.

    The comparison is null-safe. ``keys_df`` should be materialized, because its size is checked:
    if it is small enough, it is broadcast to avoid shuffling ``df``.
    """
    prefix = "_" * max(map(len, df.columns))
    aliases = [f"{prefix}{index}" for index in range(len(join_keys))]
    conditions = [
        key.eqNullSafe(F.col(alias)) for key, alias in zip(join_keys, aliases)
    ]
    return df.join(broadcast_if_small(keys_df).toDF(*aliases), conditions, how)
