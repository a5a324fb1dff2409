"""Wu-Manber multi-pattern search (1994), operating on words instead of characters."""

import numpy as np
import pyarrow.compute as pc

from plugtide.llm.arrays import GOLDEN_RATIO, mix64
from plugtide.llm.words import Words

BLOCK_WORDS = 2

# The text is scanned with one cursor per segment of this many words. All cursors advance together.
_SEGMENT_WORDS = 128
_HALF_HASH_BITS = np.uint64(32)


class WuManber:
    """Search tables for fixed-length patterns: the ``length`` words of ``source`` at each position in ``starts``."""

    def __init__(self, source: Words, starts: np.ndarray, length: int):
        self.length = length
        self._source, self._starts = source, starts
        self._block = min(BLOCK_WORDS, length)
        block_hashes = self._block_hashes(
            source, np.arange(len(source) - self._block + 1)
        )
        suffix_offset = length - self._block

        # Shift table: how far a window can advance before its last block could align with any pattern.
        table_bits = (16 * min(len(block_hashes), len(starts) * length)).bit_length()
        self._slot_shift = np.uint64(64 - table_bits)
        self._shifts = np.full(
            1 << table_bits, suffix_offset + 1, np.min_scalar_type(length)
        )
        for offset in range(suffix_offset + 1):
            self._shifts[block_hashes[starts + offset] >> self._slot_shift] = (
                suffix_offset - offset
            )

        keys = _build_bucket_keys(
            block_hashes[starts + suffix_offset], block_hashes[starts]
        )
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def _block_hashes(self, words: Words, positions: np.ndarray) -> np.ndarray:
        hashes = words.hashes(positions)
        for offset in range(1, self._block):
            hashes = mix64(hashes * GOLDEN_RATIO + words.hashes(positions + offset))
        return hashes

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match that lies within a single text."""
        positions, suffix_hashes = self._stops(text)
        within_text = text.text_of(positions) == text.text_of(
            positions + self.length - 1
        )
        positions = positions[within_text]
        keys = _build_bucket_keys(
            suffix_hashes[within_text], self._block_hashes(text, positions)
        )
        entry_indices = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")
        matches = [np.empty((2, 0), np.int64)]
        while (has_candidates := entry_indices < bucket_ends).any():
            positions = positions[has_candidates]
            entry_indices = entry_indices[has_candidates]
            bucket_ends = bucket_ends[has_candidates]
            matches.append(
                self._confirmed(
                    text, np.stack([positions, self._patterns[entry_indices]])
                )
            )
            entry_indices += 1
        return tuple(np.concatenate(matches, axis=1))

    def _stops(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and last-block hash of each candidate window (one with a zero shift)."""
        num_windows = len(text) - self.length + 1
        cursors = np.arange(0, num_windows, _SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + _SEGMENT_WORDS, num_windows)
        positions = [np.empty(0, np.int64)]
        suffix_hashes = [np.empty(0, np.uint64)]
        while len(cursors):
            hashes = self._block_hashes(text, cursors + self.length - self._block)
            shifts = self._shifts[hashes >> self._slot_shift]
            positions.append(cursors[shifts == 0])
            suffix_hashes.append(hashes[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]
        return np.concatenate(positions), np.concatenate(suffix_hashes)

    def _confirmed(self, text: Words, candidates: np.ndarray) -> np.ndarray:
        """Return the (position, pattern) candidates whose words all match byte for byte."""
        for offset in range(self.length):
            positions, pattern_indices = candidates
            is_match = pc.equal(
                text.take(positions + offset),
                self._source.take(self._starts[pattern_indices] + offset),
            )
            candidates = candidates[:, is_match.to_numpy(zero_copy_only=False)]
        return candidates


def _build_bucket_keys(
    suffix_hashes: np.ndarray, prefix_hashes: np.ndarray
) -> np.ndarray:
    """Build sort keys that bucket patterns by last-block hash, then order them by first-block hash."""
    return (
        suffix_hashes >> _HALF_HASH_BITS << _HALF_HASH_BITS
        | prefix_hashes >> _HALF_HASH_BITS
    )
