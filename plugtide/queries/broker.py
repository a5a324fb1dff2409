"""Topic, partition and consumer monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from plugtide.operators import offsets, sketches, topics
from plugtide.queries import sql_parts as sql
from plugtide.sources.dataset import read_table


def topic_subscription_coverage(
    spark: SparkSession,
    data_dir: str,
    pattern: str = topics.TELEMETRY_TOPICS,
    topic_list: str = "sensors, plugs,,power",
) -> DataFrame:
    """Return each topic's record count and whether the pattern and list subscriptions match it."""
    return topics.subscription_coverage(
        read_table(spark, data_dir, "broker_messages"),
        by_pattern=topics.Subscription.of(pattern=pattern),
        by_list=topics.Subscription.of(topics=topic_list),
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record skew and the most frequent message key per partition."""
    return topics.partition_skew(read_table(spark, data_dir, "broker_messages"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent message keys in each topic."""
    return sketches.frequent_keys(read_table(spark, data_dir, "broker_messages"))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset lag between the store and the broker per topic partition."""
    records = read_table(spark, data_dir, "broker_messages")
    return offsets.partition_progress(
        records, read_table(spark, data_dir, "stored_documents")
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed offset, log end offset and lag per consumer group and partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_group_lag(
        commits, read_table(spark, data_dir, "broker_messages")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag at every commit, to show when it fell behind."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_lag_history(
        commits, read_table(spark, data_dir, "broker_messages")
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker offset ranges missing from the store."""
    return offsets.lost_offset_ranges(read_table(spark, data_dir, "stored_documents"))


TOPIC_SUBSCRIPTION_COVERAGE_SQL = """
SELECT topic, count(DISTINCT partition_no) AS partitions, count(*) AS records,
       topic IN ('plug-sensors', 'sensors', 'weather', 'airquality', 'power')
           OR (contains(topic, '.')
               AND split_part(topic, '.', 1) IN ('weather', 'air', 'water', 'light', 'sys'))
           AS by_pattern,
       topic IN ('sensors', 'plugs', 'power') AS by_list
FROM broker_messages GROUP BY topic"""

PARTITION_SKEW_REPORT_SQL = """
SELECT topic, partition_no, sum(n)::BIGINT AS records, sum(bytes)::BIGINT AS value_bytes,
       sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS skew, count(key_hex) AS distinct_keys,
       first(key_hex ORDER BY n DESC, key_hex) FILTER (key_hex IS NOT NULL) AS top_key_hex,
       coalesce(max(n) FILTER (key_hex IS NOT NULL), 0) AS top_key_records
FROM (SELECT topic, partition_no, hex(msg_key) AS key_hex, count(*) AS n,
             coalesce(sum(octet_length(msg_value)), 0) AS bytes
      FROM broker_messages GROUP BY ALL)
GROUP BY topic, partition_no"""

PARTITION_PROGRESS_SQL = f"""
SELECT topic, partition_no, current_offset, end_offset, end_offset - current_offset AS lag
FROM (SELECT topic, partition_no, max(msg_offset) + 1 AS end_offset FROM broker_messages GROUP BY ALL)
LEFT JOIN (SELECT topic, partition_no, max(msg_offset) + 1 AS current_offset
           FROM {sql.LINEAGE} GROUP BY ALL) USING (topic, partition_no)"""

CONSUMER_GROUP_LAG_SQL = """
SELECT group_id, topic, partition_no, current_offset, max(msg_offset) + 1 AS end_offset,
       end_offset - current_offset AS lag,
       min(arrived_at) FILTER (msg_offset >= current_offset) AS oldest_waiting
FROM (SELECT group_id, topic, partition_no,
             last(next_offset ORDER BY committed_at, next_offset) AS current_offset
      FROM offset_commits GROUP BY ALL)
LEFT JOIN broker_messages USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, current_offset"""

CONSUMER_LAG_HISTORY_SQL = """
SELECT group_id, topic, partition_no, committed_at, max(next_offset) AS current_offset,
       max(msg_offset) FILTER (arrived_at <= committed_at) + 1 AS end_offset,
       end_offset - current_offset AS lag
FROM offset_commits LEFT JOIN broker_messages USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, committed_at"""

LOST_OFFSET_RANGES_SQL = f"""
SELECT *, last_missing - first_missing + 1 AS missing
FROM (SELECT topic, partition_no, msg_offset + 1 AS first_missing,
             lead(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1
                 AS last_missing
      FROM {sql.LINEAGE})
WHERE last_missing >= first_missing"""
