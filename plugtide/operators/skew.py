"""Joins and row expansion that keep tasks balanced under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.scratch import materialize
from plugtide.session import SKEW_JOIN_DEFAULTS, set_defaults

# When set, this session config overrides the limit passed by the caller.
BROADCAST_LIMIT_SETTING = "spark.plugtide.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 64 << 20
HOT_KEY_SHARE = 0.0005
COPIES_PER_TASK = 65_536
ROWS_PER_SALT_BUCKET = 256


def choose_join_strategy(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> str:
    """Return the join hint for ``df``: ``broadcast`` if it is within the size limit, else ``merge``.

    Size is measured on the rows serialized as JSON. Larger inputs use a sort-merge join with AQE skew
    handling. Measuring executes the plan, so materialize expensive inputs first.
    """
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    if (size_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(limit_bytes))
    ):
        return "broadcast"
    set_defaults(df.sparkSession, SKEW_JOIN_DEFAULTS)
    return "merge"


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Apply the join hint selected by ``choose_join_strategy``."""
    return df.hint(choose_join_strategy(df, limit_bytes))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join facts to a lookup table that has one row per key and grows with the data.

    If the lookup is too large to broadcast, the join is split: hot keys use a broadcast join against
    only their lookup rows, and the other keys use a sort-merge join. AQE alone is not enough: it
    detects skew by compressed size, so it misses hot keys whose rows are duplicates.
    """
    keys = list(keys)
    if choose_join_strategy(lookup) == "broadcast":
        return facts.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    )
    # A single pass finds every key with at least this share and returns at most 1 / share keys.
    is_hot = key_hash.isin(
        facts.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    hot_joined = facts.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), keys, how
    )
    return hot_joined.unionByName(
        facts.filter(~is_hot).join(lookup.hint("merge"), keys, how)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for small shuffles that feed expensive stages.

    AQE sizes partitions by bytes and would coalesce such a shuffle unless the count is explicit.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    per_lane: int = ROWS_PER_SALT_BUCKET,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Inner join with salting, so that no single task produces all the matches for a hot key.

    A hot key's left rows, which should be distinct, are hashed into salt buckets of about ``per_lane``
    rows, and its right rows are replicated to every bucket. Bucket counts are computed once and
    persisted by ``keep``. ``left`` is scanned for both the counts and the join, so cache it if expensive.
    """
    keys, num_buckets = list(keys), F.coalesce("_lanes", F.lit(1))
    bucket_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / per_lane).alias("_lanes")
    )
    hot_keys = broadcast_if_small(keep(bucket_counts.filter("_lanes > 1")))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").select(*df.columns, salt.alias("_lane"))

    salted = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_buckets))
    replicated = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return (
        salted.repartition(get_shuffle_partitions(left), *keys, "_lane")
        .join(replicated, [*keys, "_lane"])
        .drop("_lane")
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    copies_per_task: int = COPIES_PER_TASK,
    at_most: int | None = None,
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding ``copy_no``. Counts must be at least 1.

    This reverses a pre-aggregation. Rows with very large counts are first split into chunks and
    repartitioned, so no single task produces all their copies. The shuffle is skipped if
    ``at_most``, a known upper bound on the counts, does not exceed ``copies_per_task``.
    """
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(copies_per_task)))
    )
    if at_most is None or at_most > copies_per_task:
        chunks = chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
    chunk_end = F.least(F.col("_first") + (copies_per_task - 1), count_col)
    return chunks.withColumn(
        "copy_no", F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")
