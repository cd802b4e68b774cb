"""Build the suffix array and longest common prefix (LCP) array of one shard by external induced sorting.

A suffix is L-type if it is larger than the suffix starting one symbol later, and S-type otherwise. An S-type
suffix that follows an L-type one is a leftmost S-type (LMS) suffix, or seed. Once the LMS suffixes are sorted,
one ascending scan sorts all L-type suffixes and one descending scan sorts all S-type suffixes: each suffix
popped from a priority queue pushes its predecessor in the text, with the LCP incremented by one. The LMS
suffixes are sorted by ranking the LMS substrings and recursively sorting the suffixes of the reduced text
(Nong, Zhang and Chan 2009; Bingmann, Fischer and Osipov 2013).

Queues and texts above a size threshold spill to memory-mapped files, and every step processes one batch of
tuples at a time, so heap usage does not grow with shard size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from grantlens.llm.arrays import run_start_mask

UNKNOWN = -1

# Suffix positions, and the LCP length of each suffix with the previous entry.
Suffixes = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Workspace:
    """Array allocator that spills arrays larger than `memory_bytes` to anonymous temp files if `folder` is set."""

    folder: str | None
    memory_bytes: int = 8 << 20
    batch: int = 1 << 16

    def array(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array."""
        if self.folder is None or size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def extend(self, array: np.ndarray, n_used: int, values: np.ndarray) -> np.ndarray:
        """Append `values` after the first `n_used` entries and return `array`, or a larger copy if they do not fit."""
        if n_used + len(values) > len(array):
            array, existing = (
                self.array(2 * n_used + len(values), array.dtype),
                array[:n_used],
            )
            array[:n_used] = existing
        array[n_used : n_used + len(values)] = values
        return array

    def batches(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.batch, size))
            for start in range(0, size, self.batch)
        ]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> Suffixes:
    """Return the suffix array of `text` in ascending order and its LCP array, capped at `max_lcp` symbols."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int16)
    level = _RecursionLevel(text, alphabet_size, workspace)
    ranks, n_distinct = level.name_stretches()
    if n_distinct < len(ranks):
        # Consecutive LMS positions are at least two symbols apart, so the LCP cap can be halved.
        order, lcp = sort_suffixes(ranks, n_distinct, (max_lcp + 1) // 2, workspace)
    else:
        order = workspace.array(len(ranks), ranks.dtype)
        lcp = workspace.array(len(ranks), np.int16)
        for batch in workspace.batches(len(ranks)):
            order[ranks[batch]] = np.arange(batch.start, batch.stop)
    return level.induce(level.sorted_seeds(order, lcp, max_lcp), max_lcp)


class _RecursionLevel:
    """The text at one recursion level. A position's code is twice its symbol, plus one if its suffix is S-type."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.text, self.space = text, workspace
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self.codes = workspace.array(len(text), np.min_scalar_type(-2 * alphabet_size))
        self.code_counts = workspace.array(2 * alphabet_size, np.int64)
        self._classify()

        # The ascending scan visits only L-type and LMS suffixes.
        self.ascending_counts = workspace.array(2 * alphabet_size, np.int64)
        self.ascending_counts[::2] = self.code_counts[::2]
        self.seeds = workspace.array(len(text) // 2 + 1, self.index_type)
        self.n_seeds = 0
        self._find_seeds()

    def _classify(self) -> None:
        next_code = -2
        for batch in reversed(self.space.batches(len(self.text))):
            symbols = self.text[batch].astype(np.int64)
            run_starts = np.flatnonzero(run_start_mask(symbols))
            base_codes = 2 * symbols[run_starts]
            is_s_type = base_codes < np.append(base_codes[1:], next_code)
            self.codes[batch] = codes = np.repeat(
                base_codes + is_s_type, np.diff(run_starts, append=len(symbols))
            )
            np.add.at(self.code_counts, codes, 1)
            next_code = codes[0]

    def _find_seeds(self) -> None:
        for batch in self.space.batches(len(self.text) - 1):
            lms_positions = (
                batch.start
                + 1
                + np.flatnonzero((self.codes[1:][batch] & 1) > (self.codes[batch] & 1))
            )
            self.seeds[self.n_seeds : self.n_seeds + len(lms_positions)] = lms_positions
            self.n_seeds += len(lms_positions)
            np.add.at(self.ascending_counts, self.codes[lms_positions], 1)
        self.seeds[self.n_seeds] = len(self.text)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: int | np.ndarray
    ) -> np.ndarray:
        """Compute the LCP lengths of the suffixes at `left` and `right` by direct comparison, up to `limit`."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        matching = np.flatnonzero(limit > 0)
        offset = 0
        while len(matching):
            shifted_text = self.text[offset:]
            matching = matching.compress(
                shifted_text.take(left[matching]) == shifted_text.take(right[matching])
            )
            lcp[matching] = offset = offset + 1
            matching = matching.compress(limit[matching] > offset)
        return lcp

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        batches = self.space.batches(self.n_seeds)
        lms_lookup = self.space.array(len(self.text), self.index_type)
        for batch in batches:
            lms_lookup[self.seeds[batch]] = np.arange(batch.start, batch.stop) + 1
        order, _ = self.induce(
            (
                (self.seeds[batch], np.zeros(batch.stop - batch.start, np.int16))
                for batch in batches
            ),
            0,
        )

        ranks = self.space.array(self.n_seeds, self.index_type)
        n_distinct = 0
        prev_start = 0
        prev_length = 0
        for batch in self.space.batches(len(order)):
            lms_indices = lms_lookup.take(order[batch])
            lms_indices = lms_indices.compress(lms_indices > 0).astype(np.intp) - 1
            starts = np.append(prev_start, self.seeds[lms_indices])
            lengths = np.append(
                prev_length, self.seeds[lms_indices + 1] - starts[1:] + 1
            )
            compare_limits = lengths[1:] * (lengths[1:] == lengths[:-1])
            is_new = (
                self.common_prefix(starts[:-1], starts[1:], compare_limits)
                < lengths[1:]
            )
            ranks[lms_indices] = n_distinct - 1 + np.cumsum(is_new)
            n_distinct = n_distinct + int(is_new.sum())
            prev_start = starts[-1]
            prev_length = lengths[-1]
        return ranks, n_distinct

    def sorted_seeds(
        self, order: np.ndarray, reduced_lcp: np.ndarray, max_lcp: int
    ) -> Iterator[Suffixes]:
        """Map the reduced text's sorted suffixes to LMS suffixes, comparing only the first differing LMS substring."""
        last_position = 0
        for batch in self.space.batches(len(order)):
            positions = self.seeds.take(order[batch])
            min_lcp = np.minimum(
                self.seeds.take(order[batch] + reduced_lcp[batch]) - positions, max_lcp
            )
            previous = np.append(last_position, positions[:-1])
            yield positions, min_lcp + self.common_prefix(
                previous + min_lcp, positions + min_lcp, max_lcp - min_lcp
            )
            last_position = positions[-1]

    def induce(self, lms_batches: Iterable[Suffixes], max_lcp: int) -> Suffixes:
        """Induce the order of all suffixes from the order of the LMS suffixes."""
        ascending = _SuffixQueue(self, descending=False)
        ascending.push(np.array([len(self.text) - 1]), np.array([UNKNOWN]))
        for positions, lcp in lms_batches:
            order = _stable_argsort(ascending.priority(positions))
            ascending.push(positions[order], lcp[order])
        ascending.drain(max_lcp)

        descending = _SuffixQueue(self, descending=True)
        positions, lcp = ascending.backwards()
        for batch in self.space.batches(len(positions)):
            l_type_indices = np.flatnonzero(self.codes.take(positions[batch]) & 1 == 0)
            descending.push(
                positions[batch][l_type_indices], lcp[batch][l_type_indices]
            )
        descending.drain(max_lcp)
        return descending.backwards()


class _SuffixQueue:
    """A monotone priority queue of (position, LCP) tuples, FIFO within each priority.

    The number of tuples per priority is known in advance, so each priority has a fixed-size bucket that is
    written and read sequentially. A scan induces the suffixes with even priority.
    """

    def __init__(self, level: _RecursionLevel, descending: bool) -> None:
        self.level = level
        self.descending = descending
        workspace = level.space
        bucket_sizes = level.code_counts[::-1] if descending else level.ascending_counts
        self.starts, self.tails = (
            workspace.array(len(bucket_sizes) + 1, np.int64) for _ in range(2)
        )
        np.cumsum(bucket_sizes, out=self.starts[1:])
        self.tails[:] = self.starts
        self.positions = workspace.array(self.starts[-1], level.index_type)
        self.common = workspace.array(self.starts[-1] + 1, np.int16)
        self.positions[:] = self.common[:-1] = UNKNOWN

    def priority(self, positions: np.ndarray) -> np.ndarray:
        codes = self.level.codes.take(positions)
        return len(self.level.code_counts) - 1 - codes if self.descending else codes

    def push(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Enqueue tuples already sorted by priority. The LCP of the first tuple of each priority is not yet known."""
        priorities = self.priority(positions)
        run_starts = np.flatnonzero(run_start_mask(priorities))
        run_lengths = np.diff(run_starts, append=len(positions))
        buckets = priorities[run_starts].astype(np.intp)
        slots = np.repeat(self.tails[buckets] - run_starts, run_lengths) + np.arange(
            len(positions)
        )
        self.tails[buckets] += run_lengths
        self.positions[slots], self.common[slots] = positions, lcp
        self.common[slots[run_starts]] = UNKNOWN

    def drain(self, max_lcp: int) -> None:
        """Pop all tuples in batches and push the suffixes that they induce."""
        head = 0
        while head < len(self.positions):
            end = min(head + self.level.space.batch, len(self.positions))
            end_bucket = int(np.searchsorted(self.starts, end, "right")) - 1
            end = min(end, self.tails[end_bucket])
            positions = self.positions[head:end]
            lcp = self.common[head:end]
            if positions.min() == UNKNOWN:
                self._induce_within(positions, head, end_bucket)

            sources, priorities = self._senders(positions)
            beyond_batch = np.flatnonzero(priorities >= end_bucket)
            sources = sources[beyond_batch[_stable_argsort(priorities[beyond_batch])]]
            induced_lcp = np.zeros(len(sources), np.int16)
            if max_lcp:
                missing = np.flatnonzero(lcp == UNKNOWN)
                prev_positions = self.positions[np.maximum(head + missing - 1, 0)]
                lcp[missing] = self.level.common_prefix(
                    prev_positions, positions[missing], max_lcp
                )
                min_lcp = _range_minimum(
                    lcp, np.minimum(sources[:-1] + 1, sources[1:]), sources[1:]
                )
                induced_lcp[1:] = np.minimum(min_lcp + 1, max_lcp)
            self.push(positions[sources] - 1, induced_lcp)
            head = end

    def backwards(self) -> Suffixes:
        """Return the tuples of a drained queue in reverse order."""
        return self.positions[::-1], self.common[:0:-1]

    def _senders(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce their predecessor, and those predecessors' priorities."""
        priorities = self.priority(positions - 1)
        sources = np.flatnonzero((priorities & 1 == 0) & (positions > 0))
        return sources, priorities[sources]

    def _induce_within(self, batch: np.ndarray, head: int, end_bucket: int) -> None:
        """Fill the empty slots of a batch with the suffixes induced by the batch itself.

        Induced suffixes are ordered by priority, then by the rank of their source suffix. A source may itself be
        induced within the batch, so ties are resolved by pointer doubling.
        """
        filled = np.flatnonzero(batch != UNKNOWN)
        rounds = [(batch[filled], filled, np.arange(len(filled)))]
        offset = 0
        while len(frontier := rounds[-1][0]):
            sources, priorities = self._senders(frontier)
            in_batch = np.flatnonzero(priorities < end_bucket)
            rounds.append(
                (
                    frontier[sources[in_batch]] - 1,
                    self.tails[priorities[in_batch]] - head,
                    offset + sources[in_batch],
                )
            )
            offset += len(frontier)
        positions, slots, sources = map(np.concatenate, zip(*rounds, strict=True))

        tied = np.arange(len(filled), len(batch))
        while len(tied):
            keys = slots[tied] * len(batch) + slots[sources[tied]]
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            slots[tied] += _run_start(is_run_start) - _run_start(
                run_start_mask(slots[tied])
            )
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            sources[tied] = sources[sources[tied]]
        batch[slots[len(filled) :]] = positions[len(filled) :]


def _run_start(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort by packing each key with its index, since sorting plain integers is much faster."""
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minimum(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` over each inclusive range from `first` to `last`, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        half = 1 << power
        np.minimum(
            table[power, :-half], table[power, half:], out=table[power + 1, :-half]
        )
    powers = np.frexp(last - first + 1)[1] - 1
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + first),
        table.take(row_offsets + last + 1 - (1 << powers)),
    )
