"""Build a web archive capture index with an external merge sort.

Each task sorts its captures into a run, and the runs are materialized. They are then range partitioned
into ranges of bounded size, and each range merges its slices of all runs with a loser tree.
Partitioning uses the full sort key, so even the captures of a single URL can span many ranges.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.text import lower_ascii
from plugtide.llm.arrays import concat_ranges
from plugtide.operators.skew import broadcast_if_small, get_shuffle_partitions
from plugtide.scratch import Scratch, materialize

Key = TypeVar("Key")

CAPTURES_PER_RANGE = 200_000
# page_order breaks ties deterministically; archive and offset make the key unique.
SORT_KEY = ("url_key", "timestamp", "page_order", "archive", "offset")

_URL = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL for sorting: ``https://www.Example.com/a/?y=1&x=2#z`` becomes ``com,example)/a?x=2&y=1``."""
    host, port, path, query = (
        F.regexp_extract(lower_ascii(url), _URL, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query != "", "?").otherwise(""),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )


def build_capture_index(
    captures: DataFrame, path: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Write the rows of ``warc.read_records`` sorted by ``url_key`` and ``timestamp``, and return them.

    ``range_no`` and ``position`` record the sort order, and ``capture_no`` numbers each URL's captures
    from 1. Captures of a URL within the same second are ordered by ``page_id``, nulls last, and then
    by archive and offset. Empty input returns no rows.
    """
    keys = {
        "url_key": url_key(F.col("url")),
        "timestamp": F.regexp_replace("date", "[^0-9]", ""),
        "page_order": F.coalesce("page_id", F.lit(2**63 - 1)),
    }
    with Scratch(captures.sparkSession) as scratch:
        runs = scratch.materialize(
            captures.withColumns(keys).sortWithinPartitions(*SORT_KEY)
        )
        n_ranges = max(
            math.ceil(runs.count() / captures_per_range), get_shuffle_partitions(runs)
        )
        schema = f"{runs.schema.toDDL()}, range_no bigint, position bigint, capture_no bigint, on_edge boolean"
        merged = scratch.materialize(
            runs.repartitionByRange(n_ranges, *SORT_KEY).mapInArrow(
                _merge_range, schema
            )
        )

        # Only a range's first and last URL can cross a boundary, so the window needs at most two rows per range.
        preceding = (
            Window.partitionBy("url_key")
            .orderBy("range_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_count = F.sum("capture_no").over(preceding).alias("before")
        url_offsets = scratch.materialize(
            merged.filter("on_edge").select("range_no", "url_key", prior_count).dropna()
        )
        joined = merged.join(
            broadcast_if_small(url_offsets), ["range_no", "url_key"], "left"
        )
        numbered = joined.withColumn(
            "capture_no", F.col("capture_no") + F.coalesce("before", F.lit(0))
        )
        return materialize(numbered.drop("page_order", "on_edge", "before"), path=path)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches)
    keys = list(
        zip(*(captures[name].to_pylist() for name in SORT_KEY), itertools.count())
    )
    # The shuffle concatenates slices of the sorted runs; a new slice starts wherever the key decreases.
    starts = [
        0,
        *(row for row in range(1, len(keys)) if keys[row] < keys[row - 1]),
        len(keys),
    ]
    merged = list(
        merge_runs([keys[start:end] for start, end in itertools.pairwise(starts)])
    )

    url_counts = np.array(
        [len(list(group)) for _, group in itertools.groupby(merged, lambda key: key[0])]
    )
    positions = np.arange(len(merged))
    index_columns = {
        "range_no": np.full(len(merged), TaskContext.get().partitionId()),
        "position": positions,
        "capture_no": concat_ranges(np.ones_like(url_counts), url_counts),
        "on_edge": np.isin(positions, [url_counts[0] - 1, len(merged) - 1]),
    }
    sorted_captures = captures.take([key[-1] for key in merged])
    yield from pa.table(
        dict(zip(sorted_captures.column_names, sorted_captures.columns)) | index_columns
    ).to_batches()


def merge_runs(runs: Sequence[Iterable[Key]]) -> Iterator[Key]:
    """Merge k sorted runs with a loser tree, using one comparison per level for each key.

    Run ``r`` is leaf ``k + r``, and the parent of node ``n`` is ``n // 2``. Each internal node stores the
    run that lost its comparison, so advancing the winner only repeats the comparisons on its path to the root.
    """
    iterators = list(map(iter, runs))
    exhausted = object()
    k = len(runs)
    heads = [next(iterator, exhausted) for iterator in iterators]

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not exhausted and (
            heads[other] is exhausted or heads[run] < heads[other]
        )

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not exhausted:
        yield heads[winner]
        heads[winner] = next(iterators[winner], exhausted)
        node = (k + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
