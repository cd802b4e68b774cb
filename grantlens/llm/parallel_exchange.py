"""Distributed exchange clustering for any number of units, with pair counts and classes held in DataFrames.

Unit u has index u // n_blocks in block u % n_blocks. A tile holds the sparse pair counts between two
blocks. In each sweep, every block aggregates its tiles into neighbouring-class counts, which determine
the best class for each of its units. Only the class-pair counts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
)

from grantlens.llm.arrays import mix64, run_start_mask
from grantlens.llm.corpus import store
from grantlens.llm.word_classes import MAX_SWEEPS, best_classes, log_likelihood

# These two settings limit per-task memory and do not affect the results.
BLOCK_UNITS = 1 << 13
BUFFERED_PAIRS = 1 << 21

TILE_SCHEMA = "first int, second int, cells binary, counts binary"
CLASSES_SCHEMA = "other int, classes binary, least_draw double"
NEIGHBOURS_SCHEMA = "block int, classes binary, least_draw double, around binary, repeats binary, between array<long>"


def count_blocks(n_units: int) -> int:
    return math.ceil(n_units / BLOCK_UNITS)


def to_tiles(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs, given as arrays of units and their successors. A tile may be split across several rows."""
    key_buffer = []
    for first, second in pairs:
        (row, first_block), (column, second_block) = np.divmod(
            first, n_blocks
        ), np.divmod(second, n_blocks)
        key_buffer.append(
            ((first_block * n_blocks + second_block) * BLOCK_UNITS + row) * BLOCK_UNITS
            + column
        )
        if sum(map(len, key_buffer)) >= BUFFERED_PAIRS:
            yield _count_cells(np.concatenate(key_buffer), n_blocks)
            key_buffer = []
    if any(map(len, key_buffer)):
        yield _count_cells(np.concatenate(key_buffer), n_blocks)


def run_parallel_exchange(
    partial_tiles: DataFrame, initial_classes: DataFrame, n_blocks: int, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Refine `initial_classes` and return the final assignments, in the same format, and the class-pair counts.

    `initial_classes` maps each `unit` (numbered from 0) to a `class`; `partial_tiles` is the output of `to_tiles`.
    Each sweep evaluates all units and moves them simultaneously. Individually beneficial moves can conflict; if
    so, the sampled fraction of moves is halved, down to a single move, until the log-likelihood improves, and
    later sweeps start at one half. Stops when even a single move brings no improvement, or after `MAX_SWEEPS`.
    """
    by_tile = partial_tiles.repartition("first", "second").sortWithinPartitions(
        "first", "second"
    )
    tiles = store(by_tile.mapInArrow(_merge_tiles, TILE_SCHEMA))
    by_block = initial_classes.withColumn(
        "other", (col("unit") % n_blocks).cast("int")
    ).groupBy("other")
    count_neighbours = partial(_count_neighbours, tiles, n_blocks, n_classes)
    neighbours, pair_counts, _ = count_neighbours(
        by_block.applyInArrow(_pack_classes, CLASSES_SCHEMA)
    )

    sweep, fraction = 0, 1.0
    while sweep < MAX_SWEEPS:
        proposed = neighbours.mapInArrow(
            partial(_reassign_units, pair_counts, n_blocks, sweep, fraction),
            CLASSES_SCHEMA,
        )
        new_neighbours, new_pair_counts, min_draw = count_neighbours(proposed)
        if log_likelihood(new_pair_counts) > log_likelihood(pair_counts):
            neighbours = new_neighbours
            pair_counts = new_pair_counts
            sweep = sweep + 1
            fraction = max(fraction, 0.5)
        elif min_draw not in (fraction, math.inf):
            fraction = max(fraction / 2, min_draw)
        else:
            break
    classes = neighbours.select("block", "classes")
    return (
        classes.mapInArrow(partial(_unpack_classes, n_blocks), "unit long, class long"),
        pair_counts,
    )


def _count_neighbours(
    tiles: DataFrame, n_blocks: int, n_classes: int, classes: DataFrame
) -> tuple[DataFrame, np.ndarray, float]:
    """Return per-unit neighbouring-class counts, class-pair counts, and the minimum draw of any candidate move."""
    sides = (
        struct(
            col(block_col).alias("block"),
            col(other_col).alias("other"),
            lit(side).alias("side"),
        )
        for side, (block_col, other_col) in enumerate(
            [("first", "second"), ("second", "first")]
        )
    )
    replicated_classes = classes.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    neighbours = store(
        tiles.select(inline(array(*sides)), "cells", "counts")
        .unionByName(replicated_classes, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "other", asc_nulls_first("side"))
        .mapInArrow(partial(_sum_tiles, n_classes), NEIGHBOURS_SCHEMA)
    )
    cells = neighbours.select(posexplode("between"), "least_draw")
    totals = (
        cells.groupBy("pos")
        .agg(F.sum("col"), F.min("least_draw"))
        .toArrow()
        .sort_by("pos")
    )
    return (
        neighbours,
        totals[1].to_numpy().reshape(n_classes, n_classes).astype(float),
        totals[2][0].as_py(),
    )


def _sum_tiles(
    n_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate tiles by block. Each `other` block's classes must sort directly before the two shared tiles."""
    for block, rows in groupby(_rows(batches), itemgetter("block")):
        context_counts = np.zeros((2, BLOCK_UNITS * n_classes), np.int64)
        self_counts = np.zeros(BLOCK_UNITS, np.int64)
        for row in rows:
            if row["side"] is None:
                classes = _unpack(row["classes"])
                if row["other"] == block:
                    block_classes = classes
                    min_draw = row["least_draw"]
                continue
            cells = _unpack(row["cells"])
            counts = _unpack(row["counts"])
            coords = cells // BLOCK_UNITS, cells & (BLOCK_UNITS - 1)
            indices = coords[row["side"]]
            other_indices = coords[1 - row["side"]]
            np.add.at(
                context_counts[row["side"]],
                indices * n_classes + classes[other_indices],
                counts,
            )
            if row["other"] == block:
                self_counts[indices[indices == other_indices]] = counts[
                    indices == other_indices
                ]
        context_counts = context_counts.reshape(2, -1, n_classes)[
            :, : len(block_classes)
        ]
        pair_counts = np.zeros((n_classes, n_classes), np.int64)
        np.add.at(pair_counts, block_classes, context_counts[0])
        yield _single_row_batch(
            block=np.int32(block),
            classes=_pack(block_classes),
            least_draw=min_draw,
            around=_pack(context_counts),
            repeats=_pack(self_counts[: len(block_classes)]),
            between=pair_counts.ravel(),
        )


def _reassign_units(
    between: np.ndarray,
    n_blocks: int,
    sweep: int,
    share: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move each unit to its best class if its pseudorandom draw in [0, 1] is at most `share`."""
    for row in _rows(batches):
        current_classes = _unpack(row["classes"])
        units = np.arange(len(current_classes)) * n_blocks + row["block"]
        following, preceding = _unpack(row["around"]).reshape(
            2, len(current_classes), -1
        )
        target_classes = best_classes(
            current_classes, following, preceding, _unpack(row["repeats"]), between
        )
        draws = mix64(mix64(units.view(np.uint64)) + np.uint64(sweep)) / 2.0**64
        yield _single_row_batch(
            other=np.int32(row["block"]),
            classes=_pack(np.where(draws <= share, target_classes, current_classes)),
            least_draw=draws[target_classes != current_classes].min(initial=np.inf),
        )


def _count_cells(keys: np.ndarray, n_blocks: int) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    tiles, cells = np.divmod(keys, BLOCK_UNITS**2)
    starts = np.flatnonzero(run_start_mask(tiles))
    first, second = (
        blocks.astype(np.int32) for blocks in np.divmod(tiles[starts], n_blocks)
    )
    cells, counts = (
        [_pack(chunk) for chunk in np.split(values, starts[1:])]
        for values in (cells, counts)
    )
    return pa.record_batch(
        {"first": first, "second": second, "cells": cells, "counts": counts}
    )


def _merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        cells, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        order = np.argsort(cells, kind="stable")
        starts = np.flatnonzero(run_start_mask(cells[order]))
        return cells[order[starts]], np.add.reduceat(counts[order], starts)

    for (first, second), rows in groupby(_rows(batches), itemgetter("first", "second")):
        partial_counts, n_buffered = [], 0
        for row in rows:
            partial_counts.append((_unpack(row["cells"]), _unpack(row["counts"])))
            n_buffered += len(partial_counts[-1][0])
            if n_buffered >= BUFFERED_PAIRS:
                partial_counts, n_buffered = [merge_counts(partial_counts)], 0
        cells, counts = merge_counts(partial_counts)
        yield _single_row_batch(
            first=np.int32(first),
            second=np.int32(second),
            cells=_pack(cells),
            counts=_pack(counts),
        )


def _pack_classes(block: pa.Table) -> pa.Table:
    classes = _pack(block.sort_by("unit")["class"].to_numpy())
    return pa.table(
        {"other": block["other"][:1], "classes": [classes], "least_draw": [np.inf]}
    )


def _unpack_classes(
    n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        classes = _unpack(row["classes"])
        yield pa.record_batch(
            {
                "unit": np.arange(len(classes)) * n_blocks + row["block"],
                "class": classes,
            }
        )


def _pack(values: np.ndarray) -> bytes:
    """Serialize non-negative integers in the smallest dtype that fits, with a trailing byte for the dtype width."""
    width = np.min_scalar_type(values.max()).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], f"<u{packed[-1]}").astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _single_row_batch(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})
