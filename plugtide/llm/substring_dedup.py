"""Cross-document deduplication of word windows, with a count-min sketch prefilter.

Most windows occur once, and grouping them all exactly would shuffle several times the corpus size. The
first pass therefore builds a count-min sketch for each block and merges them. The sketch never
underestimates, so every duplicate window has an estimated count of at least two. Only those candidates
are grouped exactly in the second pass.

A fixed-size sketch would saturate and filter nothing out. This one is sharded by window hash and
scales with the corpus; it is never collected in one place.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plugtide.llm import parcels, repeats
from plugtide.llm.arrays import GOLDEN_RATIO, distinct, mix64
from plugtide.llm.blocks import TextBlock, store_text_blocks
from plugtide.scratch import new_scratch_path

WINDOW_WORDS = 13
# These defaults keep the false positive rate for unique windows under 2%.
SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4.0

_ESTIMATES, _CLAIMS = range(2)


class CountMinSketch:
    """Upper bounds on the frequency of each 32-bit key (Cormode and Muthukrishnan, 2005)."""

    def __init__(self, depth: int, width: int):
        self._counters = np.zeros((depth, max(width, 1)), np.uint32)

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        hashes = mix64(
            keys.view(np.uint64) * GOLDEN_RATIO + np.uint64(row)
        ) >> np.uint64(32)
        return (hashes * np.uint64(self._counters.shape[1]) >> np.uint64(32)).view(
            np.int64
        )

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in sparse sketches, given as keys and their counts."""
        for row, counters in enumerate(self._counters):
            np.add.at(counters, self._cells(keys, row), counts.astype(np.uint32))

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's frequency as the minimum of its counters."""
        return np.min(
            [
                counters[self._cells(keys, row)]
                for row, counters in enumerate(self._counters)
            ],
            axis=0,
        )


class _BlockSketch:
    """The partial sketch for one block, stored sparsely because nearly all its counters are zero."""

    def __init__(self, block: TextBlock, window_words: int, shards: int):
        self._sender = block.number
        self._starts = block.words.window_starts(window_words)
        hashes = block.words.window_hashes(window_words)[self._starts]
        self._hashes, self._places = distinct(hashes.view(np.int64)[None])
        self._shards = parcels.assign_shards(self._hashes, shards)

    def send(self) -> pa.Table:
        # Cap counts at 2: only unique vs. repeated matters, and small counts avoid counter overflow.
        counts = np.minimum(np.bincount(self._places), 2)
        return parcels.send(
            np.vstack([self._hashes & 0xFFFFFFFF, counts]),
            self._shards,
            self._sender,
            _ESTIMATES,
        )

    def estimated_repeated(self, replies: pa.Table) -> np.ndarray:
        (is_repeated,) = parcels.align_replies(
            self._shards, parcels.about(replies, _ESTIMATES), 1
        )
        return self._starts[(is_repeated > 0)[self._places]]


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = SKETCH_DEPTH,
    counters_per_window: float = COUNTERS_PER_WINDOW,
) -> DataFrame:
    """Remove from each ``text`` every word window also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and repeats within one document are kept. Sketch size affects only performance.

    Returns, per row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (end exclusive)
    and the remaining ``text``. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = documents.sparkSession
    scratch_dir = new_scratch_path(spark, "windows")
    blocks_df, n_words = store_text_blocks(documents, f"{scratch_dir}/blocks")
    shards = parcels.shard_count(spark, n_words)

    def emit_sketch(row: pa.Table) -> pa.Table:
        return _BlockSketch(TextBlock(row), window_words, shards).send()

    def merge_and_estimate(messages: pa.Table) -> pa.Table:
        keys, counts = parcels.unpack_messages(messages, 2)
        sketch = CountMinSketch(sketch_depth, int(counters_per_window * len(keys)))
        sketch.merge(keys, counts)
        return parcels.build_replies(messages, sketch.estimate(keys)[None] > 1)

    def fingerprint_candidates(
        block: TextBlock, replies: pa.Table
    ) -> repeats.WindowFingerprints:
        starts = _BlockSketch(block, window_words, shards).estimated_repeated(replies)
        return repeats.WindowFingerprints(block, starts, window_words, shards)

    def emit_fingerprints(row: pa.Table, replies: pa.Table) -> pa.Table:
        return fingerprint_candidates(TextBlock(row), replies).send(_CLAIMS)

    def deduplicate(row: pa.Table, replies: pa.Table) -> pa.Table:
        block = TextBlock(row)
        duplicate_starts = fingerprint_candidates(block, replies).lost(
            parcels.about(replies, _CLAIMS)
        )
        return repeats.cut_windows(block, duplicate_starts, window_words)

    sketches_df = parcels.apply_per_receiver(blocks_df, emit_sketch)
    estimates_df = parcels.materialize_messages(
        parcels.apply_per_receiver(sketches_df, merge_and_estimate),
        f"{scratch_dir}/estimates",
    )
    dup_flags_df = parcels.apply_per_receiver(
        parcels.deliver(estimates_df, blocks_df, emit_fingerprints),
        repeats.settle_claims,
    )
    replies_df = estimates_df.union(dup_flags_df)
    return repeats.with_string_text(
        parcels.deliver(
            replies_df, blocks_df, deduplicate, repeats.DEDUPLICATED_DOCUMENTS_SCHEMA
        )
    )
