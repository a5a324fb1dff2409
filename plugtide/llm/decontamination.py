"""Detect n-gram overlap between a corpus and benchmark items to keep test data out of training data."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.llm.arrays import SPANS, distinct, reduce_by_group, offsets, concat_ranges
from plugtide.llm.joins import filter_by_keys
from plugtide.llm.words import NOT_ALPHANUMERIC, Words, batch_by_size, to_utf8_bytes
from plugtide.llm.wu_manber import WuManber
from plugtide.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# The search index for a block of items is about ten times the size of its text.
ITEM_BLOCK_BYTES = 8 << 20

_SEARCH_BYTES = 4 << 20
_HITS_SCHEMA = f"n_words bigint, spans {SPANS}, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Search documents ``(doc_id, text)`` for word windows from benchmark items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (end-exclusive ranges of matched words),
    ``n_hit`` (matched word count), ``item_ids`` (sorted strings) and ``contaminated``, which is true
    if there are matches and they cover at least ``contaminated_percent`` percent of the words.

    Null text is treated as empty, and items without words never match. Items with a null id can match
    but are omitted from ``item_ids``. Rows are deduplicated by id and text, with nulls comparing equal.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark no matches.

    Items are broadcast in blocks of bounded size. Each block requires one scan of the documents,
    and document text is never shuffled.
    """
    sc = documents.sparkSession.sparkContext
    items = (
        benchmark.select(F.col("item_id").cast("string"), to_utf8_bytes())
        .distinct()
        .toLocalIterator()
    )
    blocks = batch_by_size(items, lambda item: len(item[1]) + 32, item_block_bytes)
    indexes = [sc.broadcast(_BenchmarkIndex(block, window_words)) for block in blocks]
    indexes = indexes or [sc.broadcast(_BenchmarkIndex([], window_words))]
    hits = reduce(
        DataFrame.union, (_search_documents(documents, index) for index in indexes)
    )
    spans = F.flatten(F.collect_set("spans"))
    aggregated = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        F.sort_array(spans.getField("start")).alias("starts"),
        F.sort_array(spans.getField("end")).alias("ends"),
    )
    merged = aggregated.withColumn(
        "spans", _merge_spans(F.col("starts"), F.col("ends"))
    ).drop("starts", "ends")
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    meets_threshold = 100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    return merged.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **rule) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated, preserving all columns."""
    results = find_contamination(documents, benchmark, **rule)
    contaminated = materialize(
        results.filter("contaminated").select("doc_id", "text_hash")
    )
    return filter_by_keys(
        documents, [F.col("doc_id"), F.xxhash64("text")], contaminated, "anti"
    )


def _search_documents(documents: DataFrame, index: Broadcast) -> DataFrame:
    @F.arrow_udf(_HITS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        batches = batch_by_size((text.as_py() for text in texts), len, _SEARCH_BYTES)
        return pa.concat_arrays([index.value.hits(batch) for batch in batches])

    results = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        search(to_utf8_bytes()).alias("hits"),
    )
    return results.select("doc_id", "text_hash", "hits.*")


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge spans, given sorted starts and sorted ends. A gap occurs where all earlier spans have ended."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


class _WindowIndex:
    """An inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(self, items: Words, starts: np.ndarray, length: int):
        word_ids = (
            items.take(np.arange(len(items))).dictionary_encode().indices.to_numpy()
        )
        pattern_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            _, pattern_ids = distinct(
                np.stack([pattern_ids, word_ids[starts + offset]])
            )
        self.matcher = WuManber(
            items, reduce_by_group(np.minimum, starts, pattern_ids), length
        )
        self._items = items.text_of(starts)[np.argsort(pattern_ids)]
        self._bounds = offsets(np.bincount(pattern_ids))

    def items_with(self, pattern_id: int) -> list[int]:
        return self._items[
            self._bounds[pattern_id] : self._bounds[pattern_id + 1]
        ].tolist()


class _BenchmarkIndex:
    """A block of items, indexed separately per window length so short items do not slow down other searches."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._windows = list(
            self._by_length([bytes(text) for _, text in items], window_words)
        )

    @staticmethod
    def _by_length(texts: Sequence[bytes], window_words: int) -> Iterator[_WindowIndex]:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        lengths = np.minimum(words.counts(), window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            mask = lengths == length
            yield _WindowIndex(
                words,
                concat_ranges(
                    words.bounds[:-1][mask], words.counts()[mask] - length + 1
                ),
                length,
            )

    def hits(self, texts: Sequence[bytes]) -> pa.StructArray:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        occurrences = [np.empty((2, 0), np.int64)]
        matched_items = defaultdict(set)
        for window_index in self._windows:
            positions, pattern_ids = window_index.matcher.search(words)
            occurrences.append(
                np.stack([positions, positions + window_index.matcher.length])
            )
            for text_id, pattern_id in set(
                zip(words.text_of(positions).tolist(), pattern_ids.tolist())
            ):
                matched_items[text_id].update(
                    self._item_ids[item] for item in window_index.items_with(pattern_id)
                )
        item_ids = [
            sorted(matched_items[text_id] - {None}) for text_id in range(len(texts))
        ]
        spans = words.spans(*np.concatenate(occurrences, axis=1))
        fields = [
            pa.array(words.counts()),
            spans,
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])
