"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a maximal run of characters other than ASCII whitespace. Hashes are case-insensitive for A-Z.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from grantlens.llm.arrays import (
    sizes_to_offsets,
    byte_view,
    enumerate_lists,
    sliding_window_integers,
    odd_constants,
    mix64,
    run_start_mask,
)

SHINGLE_WORDS = 5

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass
class Words:
    """Byte offsets of the words in `data`. Text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = byte_view(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def beginnings(self, n_bytes: int) -> Words:
        return Words(
            self.data,
            self.starts,
            np.minimum(self.ends, self.starts + n_bytes),
            self.bounds,
        )

    def endings(self, n_bytes: int) -> Words:
        return Words(
            self.data,
            np.maximum(self.starts, self.ends - n_bytes),
            self.ends,
            self.bounds,
        )

    def hashes(self) -> np.ndarray:
        starts = self.starts
        lengths = self.ends - self.starts
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        blocks = sliding_window_integers(self.data + is_upper * np.uint8(0x20), 8)

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                mix64(blocks[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_block(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        word_indices, block_indices = enumerate_lists((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * block_indices + 8
        np.add.at(
            hashes,
            word_indices,
            hash_block(starts[word_indices] + offsets, lengths[word_indices] - offsets),
        )
        return hashes


def shingle_sets(
    texts: pa.Array, size: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's `size`-word shingles, and the per-text offsets.

    A text with fewer than `size` words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(texts)
    counts = np.diff(words.bounds)
    padded_offsets = words.bounds + size * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[
        np.arange(len(words.starts)) + size * np.repeat(np.arange(len(counts)), counts)
    ] = words.hashes()
    window_hashes = sum(
        padded[i : i - size] * factor for i, factor in enumerate(odd_constants(size))
    )

    shingle_counts = np.maximum(counts - size + 1, counts > 0)
    text_indices, positions = enumerate_lists(shingle_counts)
    shingles = mix64(window_hashes[padded_offsets[text_indices] + positions])
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles) | (positions == 0)
    return shingles[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]
