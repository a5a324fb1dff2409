"""NumPy helpers for processing data within a single task.

A *record matrix* is an int64 array with one row per field and one column per record, so that each
field is contiguous and ``first, second = records`` unpacks the fields.
"""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
SPANS = "array<struct<start: bigint, end: bigint>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_records(records: np.ndarray) -> np.ndarray:
    """Return a uint64 hash of each record. Use the high bits for partitioning and sorting."""
    hashes = records[0].view(np.uint64) * GOLDEN_RATIO
    for field in records[1:]:
        hashes ^= hashes >> np.uint64(32)
        hashes += field.view(np.uint64)
        hashes *= GOLDEN_RATIO
    return hashes


def distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records in hash order, and each input record's index into them."""
    # NumPy's sort is several times faster than argsort, so pack the index into the low bits of the hash.
    count = records.shape[1]
    index_mask = np.uint64((1 << count.bit_length()) - 1)
    hashes = hash_records(records) & ~index_mask
    hashes |= np.arange(count, dtype=np.uint64)
    hashes.sort()
    order = (hashes & index_mask).view(np.int64)
    hashes &= ~index_mask
    sorted_records = np.empty(records.shape, np.int64)
    for field, target in zip(records, sorted_records):
        field.take(order, out=target, mode="clip")
    is_new = is_run_start(sorted_records)
    if len(collisions := hashes[is_new & ~is_run_start(hashes[None])]):
        starts, ends = (
            np.searchsorted(hashes, np.unique(collisions), side)
            for side in ("left", "right")
        )
        colliding = concat_ranges(starts, ends - starts)
        order[colliding] = order[
            colliding[np.lexsort([*sorted_records[:, colliding], hashes[colliding]])]
        ]
        sorted_records[:, colliding] = records[:, order[colliding]]
        is_new = is_run_start(sorted_records)
    inverse = np.empty(count, np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_records.compress(is_new, axis=1), inverse


def find_record_indices(records: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``records``, or -1 if absent. ``records`` must come from ``distinct``."""
    indices = np.full(queries.shape[1], -1)
    pending = np.arange(queries.shape[1])
    hashes = hash_records(records)
    query_hashes = hash_records(queries)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    probes = np.searchsorted(hashes, query_hashes)
    while len(pending) and len(order):
        candidates = order.take(probes, mode="clip")
        is_match = (records.take(candidates, axis=1) == queries).all(axis=0)
        indices[pending] = np.where(is_match, candidates, -1)
        retry = np.flatnonzero(~is_match & (probes < len(order)))
        retry = retry[hashes[probes[retry]] == query_hashes[retry]]
        pending = pending[retry]
        queries = queries[:, retry]
        query_hashes = query_hashes[retry]
        probes = probes[retry] + 1
    return indices


def is_run_start(records: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the records that differ from the previous record."""
    differs = np.ones(records.shape[1], np.bool_)
    differs[1:] = (records[:, 1:] != records[:, :-1]).any(axis=0)
    return differs


def reduce_by_group(
    ufunc: np.ufunc, values: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Reduce the int64 values of each group with ``np.add``, ``np.minimum`` or ``np.maximum``.

    Group ids must be contiguous and start at 0, like the indices returned by ``distinct``.
    """
    reduced = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    if ufunc.identity is None:
        reduced[group_ids] = values
    ufunc.at(reduced, group_ids, values.view(np.int64))
    return reduced


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_list_array(bounds: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
