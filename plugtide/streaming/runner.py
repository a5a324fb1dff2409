"""Helpers for starting streaming queries and maintaining their output tables.

Every job accepts ``every``: a trigger interval such as ``"1 minute"`` to run indefinitely, or ``None``
to process the available data in bounded micro-batches and then stop.
"""

import json
import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plugtide.functions.times import utc_date
from plugtide.operators.skew import get_shuffle_partitions
from plugtide.session import set_defaults
from plugtide.sources.filesystem import Folder
from plugtide.sources.tables import BatchId, KeyedTable, VersionedTable

# Jobs never drop late data, so they have no watermark and state is unbounded. Use RocksDB to keep it off-heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(NamedTuple):
    """A table and the streaming query that maintains it."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start the query, or resume it if the checkpoint exists."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch with a ``BatchId`` that is stable across retries.

    The writer ID is the query ID stored in the checkpoint, so a new checkpoint is never mistaken for a retry.
    """
    checkpoint_dir = Folder(stream.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        handler(
            batch_df,
            BatchId(
                json.loads(checkpoint_dir.read_text("metadata"))["id"], batch_number
            ),
        )

    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, every)


def for_each_change(
    aggregate: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on the updated rows of a streaming aggregation. The handler must be idempotent."""
    set_defaults(aggregate.sparkSession, STATE_STORE_DEFAULTS)

    def process_batch(updates: DataFrame, _: int) -> None:
        # A batch from a sort-based aggregate reports an output ordering that makes Spark 4.1 fail to read
        # it from the cache. Coalescing clears that ordering without a shuffle.
        handler(updates.coalesce(get_shuffle_partitions(updates)))

    return start(
        aggregate.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        every,
    )


def materialize_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    folder: str,
    every: str | None,
    by_day_of: str | None = None,
) -> LiveTable:
    """Upsert a streaming aggregation into ``folder/result``, checkpointing to ``folder/checkpoint``.

    Updated rows contain running totals, so rewriting a batch is idempotent. For tables that grow over time,
    set ``by_day_of`` to a timestamp key to partition by day, so each batch rewrites only the affected days.
    """
    partition_expr = utc_date(by_day_of) if by_day_of else None
    table = KeyedTable(
        aggregate.sparkSession,
        f"{folder}/result",
        aggregate.schema,
        keys,
        partition_expr,
    )
    return LiveTable(
        for_each_change(aggregate, table.upsert, f"{folder}/checkpoint", every), table
    )


def run_until(
    stop_event: threading.Event,
    start_query: Callable[[str | None], StreamingQuery],
    every: str | None,
) -> None:
    """Run a query until it terminates or ``stop_event`` is set. If stopped, drain the backlog before returning.

    Draining restarts the query with an ``availableNow`` trigger, which terminates even if records keep arriving.
    """
    query = start_query(every)
    while not query.awaitTermination(1):
        if stop_event.is_set():
            query.stop()
            start_query(None).awaitTermination()
            return
