"""Tokenize batches of texts into words, stored as arrays of byte offsets rather than Python objects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.llm.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    mix64,
    offsets,
    concat_ranges,
)

Item = TypeVar("Item")

# Two sets of word separators. Both are ASCII-only, so neither splits a multi-byte character.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def to_utf8_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit("")).cast("binary")


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (as bytes), to avoid conflicts with other input columns."""
    return documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
    )


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches totalling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = get_size(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Regroup the rows of ``select_ids_and_texts`` into batches of about ``batch_bytes`` bytes."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
    )
    for batch_rows in batch_by_size(rows, lambda row: len(row[1]) + 32, batch_bytes):
        yield pa.array([doc_id for doc_id, _ in batch_rows], pa.int64()), [
            text for _, text in batch_rows
        ]


class Words:
    """A tokenized batch of texts, with words indexed from 0 across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]``
    (exclusive), and begins at byte ``text_starts[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        # The padding lets ``hashes`` read eight bytes from any offset within a word.
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        in_word = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), np.bool_
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given positions as an Arrow binary array."""
        if not len(self):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(2 * positions)

    def hashes(
        self, positions: np.ndarray | slice = slice(None), seed: int = 0
    ) -> np.ndarray:
        """Return a uint64 hash over all bytes of each selected word. Different seeds give independent hashes."""
        starts = self.starts[positions]
        lengths = self.ends[positions] - starts
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        key = mix64(np.array([seed + 1], np.uint64))

        def hash_chunks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return mix64(
                mix64(
                    uint64_view[byte_offsets]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                    ^ key
                )
                + remaining_bytes.view(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - size + 1, 0))

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Return a uint64 hash per sliding window of ``size`` words; only those at ``window_starts`` are valid."""
        hashes, current_size = self.hashes(seed=seed), 1
        while current_size < size:
            step = min(current_size, size - current_size)
            hashes = mix64(hashes[:-step] * GOLDEN_RATIO + hashes[step:])
            current_size += step
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge overlapping or adjacent word ranges into sorted spans per text, with text-relative positions."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        running_max_ends = np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_span_start = np.ones(len(starts), np.bool_)
        is_span_start[1:] = (starts[1:] > running_max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        first_word_indices = self.bounds[text_indices[is_span_start]]
        fields = [
            starts[is_span_start] - first_word_indices,
            running_max_ends[np.roll(is_span_start, -1)] - first_word_indices,
        ]
        list_offsets = np.searchsorted(
            text_indices[is_span_start], np.arange(len(self.bounds))
        )
        return to_list_array(
            list_offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
        )
