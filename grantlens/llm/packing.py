"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest buffered piece. A subset-sum table, stored as an integer bitset,
determines how tightly the other pieces can fill the remaining capacity. Backtracking through the
table gives the number of pieces of each length to use.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, monotonically_increasing_id

from grantlens.llm.corpus import configure_session
from grantlens.llm.tokens import ID_BYTES, load_encoder

SEQUENCES_PER_BATCH = 256
PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, stored as bytes."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


def best_fit_lengths(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> list[int]:
    """Select from (length, count) pairs the lengths with the largest sum that does not exceed `capacity`.

    The search stops at the first exact fit, so earlier entries in `length_counts` are preferred.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable_sums))
        for _ in range(min(count, capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break

    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        while not (previous_sums >> total) & 1:
            selected.append(length)
            total -= length
    return selected


class PiecePool:
    """A buffer of pieces to be packed, indexed by length."""

    def __init__(self) -> None:
        self.tokens = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, deque[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, deque()).append(piece)
        self.tokens += piece.length

    def fill(self, capacity: int, max_slack: int) -> list[Piece]:
        """Remove and return the pieces for one sequence."""
        pieces = [self._take(self._lengths[-1])]
        remaining = capacity - pieces[0].length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, remaining)]
        )
        lengths = best_fit_lengths(
            ((length, len(self._pieces[length])) for length in candidate_lengths),
            remaining,
        )
        pieces += map(self._take, lengths)
        slack = remaining - sum(lengths)
        if slack > max_slack and self.tokens:
            longest = self._take(self._lengths[-1])
            pieces.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length))
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.tokens -= length
        return piece


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    eos_token_id: int = 1,
    max_slack: int = 8,
    pool_sequences: int = 2048,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and pack the ids into sequences of at most `capacity` tokens.

    Returns one row per sequence: `sequence_id`, its `ids` as unpadded little-endian 32-bit integers, and
    its `pieces` in order, each with `doc_id`, `start`, `length`, `doc_tokens` and `offset`.

    Each task packs its own partition, buffering `pool_sequences` sequences' worth of tokens, so there is
    no shuffle. Documents are split at multiples of `capacity`, and elsewhere only if the best fit would
    leave more than `max_slack` tokens unused. Only a task's last sequence can therefore exceed that slack.

    Null or empty text yields only `eos_token_id`. Every row is packed, even with a null or duplicate `doc_id`.
    Pieces of equal length are taken in FIFO order. Other columns are ignored. Empty input yields empty output.
    """
    if capacity < 1 or max_slack < 0 or pool_sequences < 0:
        raise ValueError(
            "capacity must be positive, and max_slack and pool_sequences must not be negative"
        )
    configure_session(docs.sparkSession)
    encode = load_encoder(tokenizer_path)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def generate_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        pool = PiecePool()
        for batch in batches:
            ids, offsets = encode(batch["text"])
            for doc_id, (begin, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
            ):
                document = Piece(
                    doc_id,
                    end - begin + 1,
                    0,
                    ids[begin:end].astype("<u4").tobytes() + eos_bytes,
                )
                for start in range(0, document.length, capacity):
                    pool.add(document.part(start, start + capacity))
            while pool.tokens > pool_sequences * capacity:
                yield pool.fill(capacity, max_slack)
        while pool.tokens:
            yield pool.fill(capacity, max_slack)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_as_batch, batched(generate_sequences(batches), SEQUENCES_PER_BATCH))

    fields = ", ".join(f"{name}: long" for name in PIECE_FIELDS)
    packed = docs.select("doc_id", "text").mapInArrow(
        pack_partition, f"ids binary, pieces array<struct<{fields}>>"
    )
    return packed.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with the piece's `ids` and their CRC-32 checksum."""
    piece_ids = col("ids").substr(
        col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _as_batch(sequences: Sequence[list[Piece]]) -> pa.RecordBatch:
    def build_piece_records(pieces: list[Piece]) -> list[tuple]:
        ends = accumulate(piece.length for piece in pieces)
        return [
            (
                piece.doc_id,
                piece.start,
                piece.length,
                piece.doc_tokens,
                end - piece.length,
            )
            for piece, end in zip(pieces, ends, strict=True)
        ]

    ids = pa.array(
        [b"".join(piece.ids for piece in pieces) for pieces in sequences], pa.binary()
    )
    piece_type = pa.struct([(name, pa.int64()) for name in PIECE_FIELDS])
    return pa.record_batch(
        {
            "ids": ids,
            "pieces": pa.array(
                list(map(build_piece_records, sequences)), pa.list_(piece_type)
            ),
        }
    )
