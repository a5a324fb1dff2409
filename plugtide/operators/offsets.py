"""Consumer offsets, lag and offset gaps per topic partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.functions.times import SECONDS_PER_MINUTE, floor_time
from plugtide.operators.ordered import aggregate_as_of, with_previous
from plugtide.operators.promotion import stored_coordinates
from plugtide.schemas import TOPIC_PARTITION
from plugtide.scratch import materialize

GROUP_PARTITION = ("group_id", *TOPIC_PARTITION)

_OFFSETS_PER_SLICE = 65_536


def end_offsets(records: DataFrame) -> DataFrame:
    """Return the log end offset (last offset + 1) of each topic partition."""
    return records.groupBy(*TOPIC_PARTITION).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, respecting rewinds and breaking ties by highest offset."""
    return (
        commits.groupBy(*GROUP_PARTITION)
        .agg(F.max(F.struct("committed_at", "next_offset")).alias("latest"))
        .selectExpr(
            *GROUP_PARTITION,
            "latest.next_offset AS current_offset",
            "latest.committed_at",
        )
    )


def _with_lag(offsets: DataFrame) -> DataFrame:
    return offsets.withColumn("lag", F.expr("end_offset - current_offset"))


def partition_progress(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the store's lag behind the broker in each partition, based on stored lineage."""
    stored_offsets = end_offsets(stored_coordinates(documents)).toDF(
        *TOPIC_PARTITION, "current_offset"
    )
    joined = end_offsets(records).join(stored_offsets, list(TOPIC_PARTITION), "left")
    return _with_lag(joined.select(*TOPIC_PARTITION, "current_offset", "end_offset"))


def consumer_group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each group's offset and lag per partition, with the arrival time of its oldest unconsumed record.

    A single reverse pass over the log serves all groups, which avoids joining every record to every group.
    """
    committed_offsets = materialize(
        latest_committed_offsets(commits).drop("committed_at")
    )
    backlog = aggregate_as_of(
        probes=committed_offsets.withColumn("backwards", -F.col("current_offset")),
        events=records.selectExpr(
            "*", "-msg_offset AS backwards", "arrived_at AS oldest_waiting"
        ),
        keys=TOPIC_PARTITION,
        order="backwards",
        slice_of=F.expr(f"backwards div {_OFFSETS_PER_SLICE}"),
        aggregates={"oldest_waiting": F.min("oldest_waiting")},
        few_probes=True,
    )
    return _with_lag(
        backlog.join(end_offsets(records), list(TOPIC_PARTITION), "left")
    ).select(*GROUP_PARTITION, "current_offset", "end_offset", "lag", "oldest_waiting")


def consumer_lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each group's lag at every commit, using the log end offset as of the commit time."""
    committed_offsets = commits.groupBy(*GROUP_PARTITION, "committed_at").agg(
        F.max("next_offset").alias("current_offset")
    )
    log_end_offsets = records.groupBy(
        *TOPIC_PARTITION, F.col("arrived_at").alias("committed_at")
    ).agg((F.max("msg_offset") + 1).alias("end_offset"))
    minute = floor_time("committed_at", SECONDS_PER_MINUTE)
    aggregates = {"end_offset": F.max("end_offset")}
    return _with_lag(
        aggregate_as_of(
            committed_offsets,
            log_end_offsets,
            TOPIC_PARTITION,
            "committed_at",
            minute,
            aggregates,
        )
    )


def lost_offset_ranges(documents: DataFrame) -> DataFrame:
    """Find the offset gaps between stored records in each partition."""
    offsets = stored_coordinates(documents).distinct()
    offset_slice = F.expr(f"msg_offset div {_OFFSETS_PER_SLICE}")
    return (
        with_previous(
            offsets, TOPIC_PARTITION, "msg_offset", offset_slice, ["msg_offset"]
        )
        .selectExpr(
            *TOPIC_PARTITION,
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - 1 - previous.msg_offset AS missing",
        )
        .filter("missing > 0")
    )
