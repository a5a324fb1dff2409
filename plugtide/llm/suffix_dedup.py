"""Cross-document deduplication of long passages, using a sparse suffix array.

Every window of ``min_words`` words selects one position based only on its content: its *minimiser*,
the start of the ``head_words``-word n-gram (the *head*) with the smallest hash. Identical passages
therefore select the same position, and only the suffixes at those positions are retained, about one in
eighteen. Suffixes are sharded by head. Within each shard they are sorted, adjacent suffixes are
compared, and matches are extended in both directions.

A passage shared by very many documents would cause skew by sending all their suffixes to one task.
Heads are therefore counted first, and passages around a hot head are grouped by fingerprint instead,
pre-aggregated per block before the shuffle. Both paths give the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plugtide.llm import parcels, repeats
from plugtide.llm.arrays import distinct, reduce_by_group, concat_ranges, is_run_start
from plugtide.llm.blocks import TextBlock, store_text_blocks
from plugtide.llm.words import Words
from plugtide.scratch import new_scratch_path

MIN_WORDS = 50
HEAD_WORDS = 16
SUFFIX_SKEW_THRESHOLD = 1000

_HEADS, _MATCHES, _CLAIMS = range(3)
_IN_ONE_DOCUMENT, _SHARED, _CROWDED = range(3)
# ``context`` covers all passages that select the suffix: ``lead`` preceding words, then the suffix up to
# the end of the last such passage. It starts at word ``position`` of block ``sender``.
_SUFFIXES_SCHEMA = "receiver bigint, sender bigint, holder bigint, position bigint, lead bigint, context binary"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    head_words: int = HEAD_WORDS,
    crowded_suffixes: int = SUFFIX_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove from each ``text`` every passage of at least ``min_words`` also found under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Passages are matched against
    the original input, and repeats within one document are kept. ``head_words`` and the skew threshold
    ``crowded_suffixes`` affect only performance.

    Returns, per row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans (end exclusive)
    and the remaining ``text``. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 0 < head_words < min_words:
        raise ValueError("head_words must be positive and less than min_words")
    spark = documents.sparkSession
    scratch_dir = new_scratch_path(spark, "suffixes")
    blocks_df, n_words = store_text_blocks(documents, f"{scratch_dir}/blocks")
    n_suffixes = 2 * n_words // (min_words - head_words + 2)
    head_shards, suffix_shards, fingerprint_shards = (
        parcels.shard_count(spark, n_records)
        for n_records in (n_suffixes, n_words + min_words * n_suffixes, n_words)
    )

    def build_minimisers(row: pa.Table) -> _Minimisers:
        return _Minimisers(TextBlock(row), min_words, head_words, head_shards)

    def classify_heads(messages: pa.Table) -> pa.Table:
        hashes, suffix_counts, min_ids, max_ids = parcels.unpack_messages(messages, 4)
        _, head_ids = distinct(hashes[None])
        is_single_doc = reduce_by_group(
            np.minimum, min_ids, head_ids
        ) == reduce_by_group(np.maximum, max_ids, head_ids)
        is_hot = reduce_by_group(np.add, suffix_counts, head_ids) > crowded_suffixes
        head_types = np.select(
            [is_single_doc, is_hot], [_IN_ONE_DOCUMENT, _CROWDED], _SHARED
        )
        return parcels.build_replies(messages, head_types[None, head_ids])

    def emit_suffixes(row: pa.Table, replies: pa.Table) -> pa.Table:
        return build_minimisers(row).shared_suffixes(replies, suffix_shards)

    def emit_fingerprints(row: pa.Table, replies: pa.Table) -> pa.Table:
        return (
            build_minimisers(row)
            .crowded_passages(replies, fingerprint_shards)
            .send(_CLAIMS)
        )

    def deduplicate(row: pa.Table, replies: pa.Table) -> pa.Table:
        minimisers = build_minimisers(row)
        (match_starts,) = parcels.unpack_messages(parcels.about(replies, _MATCHES), 1)
        hot_match_starts = minimisers.crowded_passages(
            replies, fingerprint_shards
        ).lost(parcels.about(replies, _CLAIMS))
        return repeats.cut_windows(
            minimisers.block,
            np.concatenate([match_starts, hot_match_starts]),
            min_words,
        )

    heads_df = parcels.apply_per_receiver(
        blocks_df, lambda row: build_minimisers(row).send_heads()
    )
    head_types_df = parcels.materialize_messages(
        parcels.apply_per_receiver(heads_df, classify_heads), f"{scratch_dir}/heads"
    )
    suffixes_df = parcels.deliver(
        head_types_df, blocks_df, emit_suffixes, _SUFFIXES_SCHEMA
    )
    matches_df = parcels.apply_per_receiver(
        suffixes_df, lambda shard: _find_duplicate_passages(shard, min_words)
    )
    dup_flags_df = parcels.apply_per_receiver(
        parcels.deliver(head_types_df, blocks_df, emit_fingerprints),
        repeats.settle_claims,
    )
    replies_df = head_types_df.union(matches_df).union(dup_flags_df)
    return repeats.with_string_text(
        parcels.deliver(
            replies_df, blocks_df, deduplicate, repeats.DEDUPLICATED_DOCUMENTS_SCHEMA
        )
    )


class _Minimisers:
    """A block's minimiser positions, each with the range of passage starts that select it."""

    def __init__(self, block: TextBlock, min_words: int, head_words: int, shards: int):
        self.block, self._min_words = block, min_words
        hashes = block.words.window_hashes(head_words)
        starts = block.words.window_starts(min_words)
        positions = _find_minimiser_positions(hashes, min_words - head_words + 1)[
            starts
        ]
        run_starts = np.flatnonzero(is_run_start(positions[None]))
        self._positions = positions[run_starts]
        self._first_starts = starts[run_starts]
        self._passages = np.diff(run_starts, append=len(starts))
        self._heads, self._head_of = distinct(
            hashes[self._positions].view(np.int64)[None]
        )
        self._shards = parcels.assign_shards(self._heads, shards)

    def send_heads(self) -> pa.Table:
        """Emit each distinct head's hash, suffix count, and minimum and maximum document id."""
        doc_ids = self.block.holders(self._positions)
        id_bounds = [
            reduce_by_group(ufunc, doc_ids, self._head_of)
            for ufunc in (np.minimum, np.maximum)
        ]
        records = np.vstack([self._heads, np.bincount(self._head_of), *id_bounds])
        return parcels.send(records, self._shards, self.block.number, _HEADS)

    def _of_kind(self, head_type: int, replies: pa.Table) -> np.ndarray:
        (head_types,) = parcels.align_replies(
            self._shards, parcels.about(replies, _HEADS), 1
        )
        return head_types[self._head_of] == head_type

    def shared_suffixes(self, replies: pa.Table, shards: int) -> pa.Table:
        """Return the suffixes whose head is shared with another document but not hot, sharded by head."""
        is_shared = self._of_kind(_SHARED, replies)
        words = self.block.words
        first_words = self._first_starts[is_shared]
        last_words = first_words + self._passages[is_shared] + self._min_words - 2
        contexts = [
            words.data[start:end]
            for start, end in zip(words.starts[first_words], words.ends[last_words])
        ]
        return pa.table(
            {
                "receiver": parcels.assign_shards(self._heads, shards)[
                    self._head_of[is_shared]
                ].astype(np.int64),
                "sender": np.full(len(first_words), self.block.number),
                "holder": self.block.holders(first_words),
                "position": first_words,
                "lead": self._positions[is_shared] - first_words,
                "context": pa.array(contexts, pa.binary()),
            }
        )

    def crowded_passages(
        self, replies: pa.Table, shards: int
    ) -> repeats.WindowFingerprints:
        """Return fingerprints of the passages whose head exceeds the skew threshold."""
        is_hot = self._of_kind(_CROWDED, replies)
        starts = concat_ranges(self._first_starts[is_hot], self._passages[is_hot])
        return repeats.WindowFingerprints(self.block, starts, self._min_words, shards)


def _find_minimiser_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & position_mask).view(np.int64)


class _SuffixArray:
    """Sorted word sequences, with the longest common prefix (LCP) length of each adjacent pair.

    Sequence ``i`` has ``sizes[i]`` words, read from ``codes[starts[i]]`` in the given direction.
    """

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, direction: int
    ):
        offsets = np.arange(sizes.max() + 1)
        rows = codes.take(starts[:, None] + direction * offsets, mode="clip")
        rows[offsets >= sizes[:, None]] = -1
        self._order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
        rows = rows[self._order]
        is_match = (rows[1:] == rows[:-1]) & (rows[1:] >= 0)
        self._common = np.concatenate([[0], is_match.argmin(axis=1)])

    def classes(self, length: int) -> np.ndarray:
        """Return a group id per sequence, equal if and only if the first ``length`` words match."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = np.cumsum(self._common < length)
        return group_ids


def _find_duplicate_passages(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Send each block the starts of its passages that match a passage with a smaller id in this shard.

    Two suffixes that match on both sides may be separated in sort order by one that matches only on
    the right. The preceding words are therefore sorted too, and every split of ``min_words`` into a
    left and a right match length is checked on whole groups of adjacent sequences.
    """
    senders, doc_ids, positions, left_sizes = (
        suffixes[name].to_numpy() for name in ("sender", "holder", "position", "lead")
    )
    words = Words(suffixes["context"].to_pylist())
    codes = words.take(np.arange(len(words))).dictionary_encode().indices.to_numpy()
    starts = words.bounds[:-1] + left_sizes
    right_sizes = words.counts() - left_sizes
    forward = _SuffixArray(codes, starts, right_sizes, 1)
    backward = _SuffixArray(codes, starts - 1, left_sizes, -1)
    matches = []
    for n_left in range(left_sizes.max() + 1):
        candidates = np.flatnonzero(
            (left_sizes >= n_left) & (right_sizes >= min_words - n_left)
        )
        _, groups = distinct(
            np.stack([backward.classes(n_left), forward.classes(min_words - n_left)])[
                :, candidates
            ]
        )
        duplicates = candidates[
            reduce_by_group(np.minimum, doc_ids[candidates], groups)[groups]
            < doc_ids[candidates]
        ]
        matches.append(
            [
                senders[duplicates],
                positions[duplicates] + left_sizes[duplicates] - n_left,
            ]
        )
    block_ids, match_starts = np.concatenate(matches, axis=1)
    return parcels.send(
        match_starts[None], block_ids, parcels.get_receiver_id(suffixes), _MATCHES
    )
