"""Shared helpers for passage deduplication: finding the first document with a window, and removing text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.llm import parcels
from plugtide.llm.arrays import SPANS, distinct, reduce_by_group
from plugtide.llm.blocks import TextBlock

DEDUPLICATED_DOCUMENTS_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS}, text binary"
)


class WindowFingerprints:
    """Fingerprints of selected windows in a block, used to find duplicates across all blocks.

    Each window is shuffled as a 128-bit fingerprint of its words. For the 3e13 windows in 100 TB of
    text, the probability of any collision is about 1e-12.
    """

    def __init__(
        self, block: TextBlock, starts: np.ndarray, window_words: int, shards: int
    ):
        self._sender = block.number
        self._starts = starts
        self._holders = block.holders(starts)
        fingerprints = np.empty((2, len(starts)), np.uint64)
        for seed in range(2 if len(starts) else 0):
            fingerprints[seed] = block.words.window_hashes(window_words, seed)[starts]
        self._windows, self._places = distinct(fingerprints.view(np.int64))
        self._first_here = reduce_by_group(np.minimum, self._holders, self._places)
        self._shards = parcels.assign_shards(self._windows, shards)

    def send(self, topic: int) -> pa.Table:
        """Emit one record per distinct window, with its fingerprint and minimum document id in this block."""
        return parcels.send(
            np.vstack([self._windows, self._first_here]),
            self._shards,
            self._sender,
            topic,
        )

    def lost(self, replies: pa.Table) -> np.ndarray:
        """Return the starts of windows also found under a smaller id, given the ``settle_claims`` replies."""
        (is_duplicate,) = parcels.align_replies(self._shards, replies, 1)
        return self._starts[
            (is_duplicate[self._places] > 0)
            | (self._first_here[self._places] < self._holders)
        ]


def settle_claims(arrived: pa.Table) -> pa.Table:
    """Reply to each record in a shard with whether its fingerprint also occurs with a smaller document id."""
    records = parcels.unpack_messages(arrived, 3)
    _, window_ids = distinct(records[:2])
    return parcels.build_replies(
        arrived,
        reduce_by_group(np.minimum, records[2], window_ids)[window_ids] < records[2:],
    )


def cut_windows(block: TextBlock, starts: np.ndarray, window_words: int) -> pa.Table:
    """Remove the words in the given windows from the block's documents, preserving other whitespace."""
    words = block.words
    removed_spans = words.spans(starts, starts + window_words)
    texts, removed_counts = [], []
    for doc_index, spans in enumerate(removed_spans.to_pylist()):
        first_word, end_word = words.bounds[doc_index : doc_index + 2]
        text_end = words.text_starts[doc_index + 1] - 1
        bounds = [
            first_word + span[field] for span in spans for field in ("start", "end")
        ]
        offsets = [
            words.text_starts[doc_index],
            *(words.starts[i] if i < end_word else text_end for i in bounds),
            text_end,
        ]
        texts.append(
            b"".join(
                words.data[start:stop]
                for start, stop in zip(offsets[::2], offsets[1::2])
            )
        )
        removed_counts.append(sum(span["end"] - span["start"] for span in spans))
    columns = [block.doc_ids, words.counts(), removed_counts, removed_spans, texts]
    return pa.table(columns, ["doc_id", "n_words", "n_removed", "removed", "text"])


def with_string_text(deduped_df: DataFrame) -> DataFrame:
    """Cast the binary ``text`` column produced by ``cut_windows`` back to a string."""
    return deduped_df.withColumn("text", F.col("text").cast("string"))
