"""Shuffle large numbers of small records as compressed arrays.

A corpus has about as many n-grams or windows as words, so one Spark row per record would shuffle many
times the corpus size. Instead, a *message* (or parcel) batches all records from one sender to one
receiver into a single row. Senders and receivers are groups of bounded size: *blocks* of documents,
and *shards* of a key space. A sender pre-aggregates its records and hash-partitions them on the whole
key, so even a hot key adds only one record per sender to its shard.
"""

import math
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.llm.arrays import hash_records, offsets, concat_ranges, is_run_start
from plugtide.scratch import SHUFFLE_CLEANUP_SETTINGS
from plugtide.session import overridden

PARCELS = "receiver bigint, sender bigint, topic bigint, size bigint, payload binary"

# A task needs about 200 bytes of memory per record in a group. A message holds about the group size squared
# divided by the corpus word count, so increase this setting with the corpus size as far as memory allows.
GROUP_RECORDS_SETTING = "spark.plugtide.llm.groupRecords"
GROUP_RECORDS = 1_000_000
_LEAST_FILL = 1 / 16
# Smaller messages are uncompressed slices of one buffer, so at worst a shuffle costs one Spark row per record.
_LEAST_PACKED = 64

# Rows of stored tables are large and already compressed.
_LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def get_target_group_size(spark: SparkSession) -> int:
    """Return the target number of records per block or shard."""
    return int(spark.conf.get(GROUP_RECORDS_SETTING, str(GROUP_RECORDS)))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets, and therefore tasks, that a stored table's groups are spread over."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max_buckets)


def shard_count(spark: SparkSession, records: int) -> int:
    """Return a shard count that bounds shard size and uses every task, unless that would make shards tiny.

    Shards exchange one message per pair, so their number must scale with the data volume.
    """
    full_shards = records / get_target_group_size(spark)
    return math.ceil(
        max(full_shards, min(2 * get_bucket_count(spark), full_shards / _LEAST_FILL), 1)
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key in a record matrix. Keys from ``distinct`` are already in shard order."""
    shift = np.uint64(32)
    return (hash_records(keys) >> shift) * np.uint64(shards) >> shift


def pack(records: np.ndarray) -> bytes:
    """Compress a record matrix."""
    return _pack_runs(records, [(0, records.shape[1])])[0]


def unpack(payload: bytes, size: int) -> np.ndarray:
    """Decompress a payload of ``size`` records produced by ``pack``."""
    records = np.zeros((payload[0], size), "<i8")
    _unpack_into(_view_byte_planes(records), payload)
    return records


def _view_byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a view of the records' bytes, indexed by field, byte position and record."""
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _pack_runs(records: np.ndarray, runs: Iterable[tuple[int, int]]) -> list[bytes]:
    """Compress each run of records as byte planes, omitting all-zero planes so that small values take few bytes."""
    records = np.ascontiguousarray(records, "<i8")
    plane_mask = np.bitwise_or.reduce(records, axis=1).view(np.uint8).reshape(-1, 8) > 0
    header = bytes([len(records)]) + np.packbits(plane_mask).tobytes()
    planes = _view_byte_planes(records)
    entropy_coding_params = zstandard.ZstdCompressionParameters(
        compression_level=1, hash_log=6, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=entropy_coding_params)
    return [
        header + compressor.compress(planes[:, :, start:end][plane_mask].tobytes())
        for start, end in runs
    ]


def _unpack_into(planes: np.ndarray, payload: bytes) -> None:
    num_fields, _, size = planes.shape
    plane_mask = (
        np.unpackbits(np.frombuffer(payload, np.uint8, num_fields, 1)).reshape(-1, 8)
        > 0
    )
    body = zstandard.decompress(memoryview(payload)[1 + num_fields :])
    planes[plane_mask] = np.frombuffer(body, np.uint8).reshape(plane_mask.sum(), size)


def _compute_payload_layout(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, Iterable[tuple[int, int]]]:
    """Compute the payload layout of consecutive messages with the given sizes.

    Returns a mask of the compressed messages, the record indices of the uncompressed ones, and the
    record range of each compressed one.
    """
    is_packed = sizes >= _LEAST_PACKED
    bounds = offsets(sizes)
    raw_indices = concat_ranges(bounds[:-1][~is_packed], sizes[~is_packed])
    return is_packed, raw_indices, zip(bounds[:-1][is_packed], bounds[1:][is_packed])


def _build_message_table(
    receivers, sender: int, topic: int, sizes: np.ndarray, records: np.ndarray
) -> pa.Table:
    is_packed, raw_indices, runs = _compute_payload_layout(sizes)
    byte_offsets = offsets(np.where(is_packed, 0, 8 * len(records) * sizes))
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(records.T[raw_indices].astype("<i8").tobytes()),
    ]
    raw_payloads = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )
    return pa.table(
        {
            "receiver": pa.array(receivers, pa.int64()),
            "sender": np.full(len(sizes), sender),
            "topic": np.full(len(sizes), topic),
            "size": sizes,
            "payload": pc.replace_with_mask(
                raw_payloads,
                is_packed,
                pa.array(_pack_runs(records, runs), pa.binary()),
            ),
        }
    )


def _is_sorted(receivers: np.ndarray) -> bool:
    return (receivers[:-1] <= receivers[1:]).all()


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    """Return stable sort indices by receiver. Downcasting to narrow integers lets NumPy use radix sort."""
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )


def get_receiver_id(group: pa.Table) -> int:
    """Return the id of the block or shard that the rows belong to."""
    return group["receiver"][0].as_py()


def send(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0, topic: int = 0
) -> pa.Table:
    """Batch the records into one message per receiver."""
    if not _is_sorted(receivers):
        sort_indices = _argsort_by_receiver(receivers)
        records = records.take(sort_indices, axis=1)
        receivers = receivers[sort_indices]
    run_starts = np.flatnonzero(is_run_start(receivers[None]))
    return _build_message_table(
        receivers[run_starts].astype(np.int64),
        sender,
        topic,
        np.diff(run_starts, append=len(receivers)),
        records,
    )


def keep(records: np.ndarray, group_id: int, topic: int = 0) -> pa.Table:
    """Batch all records into one self-addressed message, to be written as a row of a stored table."""
    return _build_message_table(
        [group_id], group_id, topic, np.array(records.shape[1:]), records
    )


def about(parcels: pa.Table, topic: int) -> pa.Table:
    """Filter messages by topic."""
    return parcels.filter(pc.equal(parcels["topic"], topic))


def unpack_messages(parcels: pa.Table, num_fields: int) -> np.ndarray:
    """Return all records in the messages, ordered by sender. Each record must have ``num_fields`` fields."""
    sorted_messages = parcels.sort_by("sender")
    sizes = sorted_messages["size"].to_numpy()
    payloads = sorted_messages["payload"].to_numpy()
    is_packed, raw_indices, runs = _compute_payload_layout(sizes)
    records = np.zeros((num_fields, sizes.sum()), "<i8")
    records.T[raw_indices] = np.frombuffer(
        b"".join(payloads[~is_packed]), "<i8"
    ).reshape(-1, num_fields)
    planes = _view_byte_planes(records)
    for (start, end), payload in zip(runs, payloads[is_packed]):
        _unpack_into(planes[:, :, start:end], payload)
    return records


def build_replies(parcels: pa.Table, values: np.ndarray) -> pa.Table:
    """Build replies to the original senders, with one result per record of ``unpack_messages(parcels, ...)``."""
    if not parcels.num_rows:
        return parcels
    requests = parcels.select(["sender", "size"]).sort_by("sender")
    topic = parcels["topic"][0].as_py()
    return _build_message_table(
        requests["sender"].to_numpy(),
        get_receiver_id(parcels),
        topic,
        requests["size"].to_numpy(),
        values,
    )


def align_replies(
    receivers: np.ndarray, replies: pa.Table, num_fields: int
) -> np.ndarray:
    """Return the reply values in the order of the records that were sent to ``receivers``.

    Replies contain no keys; the sender recomputes its records from its stored row.
    """
    values = unpack_messages(replies, num_fields)
    if _is_sorted(receivers):
        return values
    inverse = np.empty(len(receivers), np.int64)
    inverse[_argsort_by_receiver(receivers)] = np.arange(len(receivers))
    return values.take(inverse, axis=1)


def apply_per_receiver(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str = PARCELS
) -> DataFrame:
    """Apply ``work`` to the rows of each block or shard."""
    return rows.groupBy("receiver").applyInArrow(lambda group: work(group), schema)


def deliver(
    parcels: DataFrame,
    stored: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = PARCELS,
    replicas: int = 1,
) -> DataFrame:
    """Cogroup the stored rows and incoming messages of each block or shard, and apply ``work`` to them.

    Either side may be empty. The stored table is not shuffled unless the incoming records are so many
    that they have to be spread over several ``replicas`` of each shard.
    """
    keys, columns = ["receiver"], parcels.columns
    if replicas > 1:
        keys.append("replica")
        stored = stored.withColumn(
            "replica", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )
        parcels = parcels.withColumn(
            "replica", F.pmod(F.hash("sender"), F.lit(replicas))
        )
    cogrouped = stored.groupBy(*keys).cogroup(parcels.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda stored_rows, messages: work(stored_rows, messages.select(columns)),
        schema,
    )


def materialize_messages(parcels: DataFrame, path: str) -> DataFrame:
    """Write messages to a new Parquet table and return it, so that later steps do not recompute them."""
    spark = parcels.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        parcels.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(PARCELS).parquet(path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table bucketed by ``receiver``, and return it."""
    spark = rows.sparkSession
    name = f"plugtide_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(path=path, **_LARGE_ROW_OPTIONS)
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer.bucketBy(get_bucket_count(spark), "receiver").saveAsTable(name)
    return _load_and_unregister_table(spark, name)


def store_with_replies(
    parcels: DataFrame, path: str, state_topic: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Materialize messages once and split them into shard state and replies.

    State rows come from ``keep`` with ``state_topic``, and replies from ``build_replies``. All rows are
    bucketed by sender, so only the replies are shuffled afterwards.
    """
    swapped_columns = {"receiver": F.col("sender"), "sender": F.col("receiver")}
    is_state = F.col("topic") == state_topic
    stored = store(parcels.withColumns(swapped_columns), path)
    return stored.filter(is_state), stored.filter(~is_state).withColumns(
        swapped_columns
    )


def read_bucketed_table(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """Read all messages that ``store`` wrote at or below ``path`` as one table. ``buckets`` must match the write."""
    name = f"plugtide_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({PARCELS}) USING parquet OPTIONS (recursiveFileLookup true) "
        f"CLUSTERED BY (receiver) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return _load_and_unregister_table(spark, name)


def _load_and_unregister_table(spark: SparkSession, name: str) -> DataFrame:
    """Load a table and drop its catalog entry.

    Spark reads bucketing metadata only from the catalog. The table is external, so its files are not deleted.
    """
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
