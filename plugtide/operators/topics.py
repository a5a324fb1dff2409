"""Topic subscriptions, and record distribution across topics and partitions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.text import split_names
from plugtide.schemas import TOPIC_PARTITION

# Matches the shared telemetry topics and the prefixes of the per-sensor-type topics.
TELEMETRY_TOPICS = (
    r"(plug-sensors|sensors|weather|airquality|power)\z|(weather|air|water|light|sys)\."
)


@dataclass(frozen=True)
class Subscription:
    """A topic filter: ``pattern`` as a regex prefix match if set, else the listed ``topics``, else all."""

    pattern: str | None = None
    topics: tuple[str, ...] = ()

    @classmethod
    def of(cls, pattern: str | None = None, topics: str | Iterable[str] | None = None):
        """Create a subscription. ``topics`` may be a comma-separated string."""
        return cls(pattern, tuple(split_names(topics)))

    def covers(self, topic: Column) -> Column:
        """Return a boolean column that is true for subscribed topics."""
        if self.pattern:
            return topic.rlike(rf"\A(?:{self.pattern})")
        return topic.isin(*self.topics) if self.topics else F.lit(True)


def filter_topics(records: DataFrame, subscription: Subscription) -> DataFrame:
    """Return the records from subscribed topics."""
    return records.filter(subscription.covers(F.col("topic")))


def topic_sizes(records: DataFrame) -> DataFrame:
    """Count the non-empty partitions and the records in each topic."""
    return records.groupBy("topic").agg(
        F.count_distinct("partition_no").alias("partitions"),
        F.count("*").alias("records"),
    )


def subscription_coverage(
    records: DataFrame, **subscriptions: Subscription
) -> DataFrame:
    """Return each topic's size, with a boolean column per subscription showing whether it matches."""
    coverage_cols = {
        name: sub.covers(F.col("topic")) for name, sub in subscriptions.items()
    }
    return topic_sizes(records).withColumns(coverage_cols)


def value_bytes() -> Column:
    """Sum the size of the record values in bytes, counting nulls as 0."""
    return F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes")


def partition_skew(records: DataFrame) -> DataFrame:
    """Return each partition's record count relative to its topic's mean, and its most frequent key."""
    has_key = F.col("msg_key").isNotNull()
    by_count_desc = F.struct((-F.col("records")).alias("order"), "msg_key")
    partition_stats = (
        records.groupBy(*TOPIC_PARTITION, "msg_key")
        .agg(F.count("*").alias("records"), value_bytes())
        .groupBy(*TOPIC_PARTITION)
        .agg(
            F.sum("records").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            F.count("msg_key").alias("distinct_keys"),
            F.hex(F.min(F.when(has_key, by_count_desc))["msg_key"]).alias(
                "top_key_hex"
            ),
            F.max(F.when(has_key, F.col("records")).otherwise(0)).alias(
                "top_key_records"
            ),
        )
    )
    topic_means = topic_sizes(records).selectExpr(
        "topic", "records / partitions AS mean_records"
    )
    return partition_stats.join(topic_means, "topic").selectExpr(
        *TOPIC_PARTITION,
        "records",
        "value_bytes",
        "records / mean_records AS skew",
        "distinct_keys",
        "top_key_hex",
        "top_key_records",
    )
