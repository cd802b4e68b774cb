"""Extract candidate duplicate passages from a corpus and label them so identical passages share a label.

A window is a substring of the minimum length that counts as a duplicate. Each window has an anchor: a
shorter substring selected only by the window's content (winnowing) and shared by about ten adjacent
windows. Identical windows have identical anchors, so a window whose anchor occurs in only one document
cannot appear in another. Every other anchor gets a label derived from one of the documents that
contain it, and adjacent windows with the same label are merged into an excerpt.

Hashes are only used to select candidates. A collision adds an excerpt but never changes a result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from grantlens.llm.arrays import (
    byte_view,
    enumerate_lists,
    flatten_lists,
    sliding_window_integers,
    mix64,
    run_start_mask,
    to_lists,
)
from grantlens.llm.corpus import store, text_or_empty

WINDOWS_PER_EXCERPT = 2048

# Select anchors in chunks of this many positions so that an offset fits in 16 bits.
_CHUNK_SIZE = 1 << 16
_DOCUMENT_TAGS = 1 << 15


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, text index, and [first, end) range of windows that selected it."""

    hashes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


def shared_excerpts(docs: DataFrame, window_size: int, n_blocks: int) -> DataFrame:
    """Return excerpts covering every occurrence of each window that appears in at least two documents.

    All occurrences of a window share one `label`. The other columns are `doc_id`, `text_hash`, `start`
    and `bytes`. Documents are hash-partitioned into `n_blocks` blocks. Each block emits an anchor at most
    twice, regardless of how many of its documents contain it.
    """
    n_buckets = (n_blocks + 1) // 2

    def group_by_block() -> GroupedData:
        text_hash = xxhash64(text_or_empty()).alias("text_hash")
        block = pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
        return (
            docs.select(col("doc_id").cast("long"), "text", text_hash)
            .withColumn("block", block)
            .groupBy("block")
        )

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _emit_anchors(block, window_size, n_buckets)

    def extract_excerpts(block: pa.Table, labels: pa.Table) -> pa.Table:
        return _extract_excerpts(block, labels, window_size, n_buckets)

    reports = group_by_block().applyInArrow(
        emit_anchors, "bucket long, block long, hashes array<int>, tags array<short>"
    )
    label_schema = "bucket long, block long, hashes array<int>, labels array<long>"
    labels = store(
        reports.groupBy("bucket").applyInArrow(_label_shared_anchors, label_schema)
    )
    excerpt_schema = "doc_id long, text_hash long, start long, label long, bytes binary"
    return (
        group_by_block()
        .cogroup(labels.groupBy("block"))
        .applyInArrow(extract_excerpts, excerpt_schema)
    )


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int, n_buckets: int
) -> _Anchors:
    """Find the anchors of all windows that lie within a single text. A hash's upper 32 bits hold its bucket."""
    anchor_bytes = 8 * max(1, window_size // 12)
    n_candidates = window_size - anchor_bytes + 1
    four_grams = sliding_window_integers(data, 4)
    chunk_offsets = np.arange(_CHUNK_SIZE, dtype=np.uint32)
    chunk_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE - n_candidates + 1):
        ranks = four_grams[start : start + _CHUNK_SIZE] * np.uint32(
            0x9E3779B1
        ) & np.uint32(0xFFFF0000)
        rolling_min = ranks | chunk_offsets[: len(ranks)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        starts = np.flatnonzero(run_start_mask(rolling_min))
        chunk_results.append(
            (start + starts, start + (rolling_min[starts] & 0xFFFF).astype(np.int64))
        )
    starts, positions = map(np.concatenate, zip(*chunk_results, strict=True))

    text_idx = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_idx + 1] - window_size + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    valid = np.flatnonzero(starts < ends)
    eight_grams = sliding_window_integers(data, 8)
    positions = positions[valid]
    hashes = np.uint64(0)
    for byte_offset in range(0, anchor_bytes, 8):
        hashes = mix64(hashes + eight_grams[byte_offset:][positions])
    buckets = (hashes >> 32) * np.uint64(n_buckets) >> 32
    return _Anchors(
        (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64),
        text_idx[valid],
        starts[valid],
        ends[valid],
    )


def _emit_anchors(block: pa.Table, window_size: int, n_buckets: int) -> pa.Table:
    """Emit the block's anchors by bucket, each tagged with the first text that contains it.

    An anchor is emitted twice if multiple texts contain it, and once otherwise.
    """
    block = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    anchors = _find_anchors(*byte_view(block["text"]), window_size, n_buckets)
    order = np.argsort(anchors.hashes)
    hashes = anchors.hashes[order]
    text_idx = anchors.texts[order]
    run_starts = np.flatnonzero(run_start_mask(hashes))
    first_text_idx = np.minimum.reduceat(text_idx, run_starts)
    repeats = 1 + (first_text_idx < np.maximum.reduceat(text_idx, run_starts))
    hashes = np.repeat(hashes[run_starts], repeats)
    tags = np.repeat(first_text_idx % _DOCUMENT_TAGS, repeats)

    bucket_starts = np.flatnonzero(run_start_mask(hashes >> 32))
    offsets = np.append(bucket_starts, len(hashes))
    return pa.table(
        {
            "bucket": hashes[bucket_starts] >> 32,
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "hashes": to_lists(hashes.astype(np.int32), offsets),
            "tags": to_lists(tags.astype(np.int16), offsets),
        }
    )


def _label_shared_anchors(reports: pa.Table) -> pa.Table:
    """Label the anchors emitted more than once in a bucket and return them for each block that emitted them."""
    hashes, row_idx = flatten_lists(reports["hashes"])
    anchor_ids, unique_hashes = pd.factorize(hashes)
    shared = np.flatnonzero(np.bincount(anchor_ids)[anchor_ids] > 1)
    candidates = (
        reports["block"].to_numpy()[row_idx[shared]] * _DOCUMENT_TAGS
        + flatten_lists(reports["tags"])[0][shared]
    )
    labels = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(labels, anchor_ids[shared], candidates)

    offsets = np.searchsorted(row_idx[shared], np.arange(len(reports) + 1))
    result = reports.select(["bucket", "block"]).append_column(
        "hashes", to_lists(hashes[shared], offsets)
    )
    return result.append_column(
        "labels", to_lists(labels[anchor_ids[shared]], offsets)
    ).filter(np.diff(offsets) > 0)


def _extract_excerpts(
    block: pa.Table, labeled: pa.Table, window_size: int, n_buckets: int
) -> pa.Table:
    data, offsets = byte_view(block["text"])
    anchors = _find_anchors(data, offsets, window_size, n_buckets)
    hashes, row_idx = flatten_lists(labeled["hashes"])
    hashes, first_idx = np.unique(
        labeled["bucket"].to_numpy()[row_idx] << 32 | hashes.view(np.uint32),
        return_index=True,
    )
    match_idx = pd.Index(hashes).get_indexer(anchors.hashes)
    shared = np.flatnonzero(match_idx >= 0)
    labels = flatten_lists(labeled["labels"])[0][first_idx[match_idx[shared]]]
    _, text_idx, starts, ends = (values[shared] for values in anchors)

    is_start = run_start_mask(labels)
    is_start[1:] |= starts[1:] != ends[:-1]
    labels = labels[is_start]
    text_idx = text_idx[is_start]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    run_idx, excerpt_idx = enumerate_lists(-((starts - ends) // WINDOWS_PER_EXCERPT))
    byte_starts = starts[run_idx] + excerpt_idx * WINDOWS_PER_EXCERPT
    byte_ends = (
        np.minimum(byte_starts + WINDOWS_PER_EXCERPT, ends[run_idx]) + window_size - 1
    )
    content = data.tobytes()
    excerpts = [
        content[start:end]
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"].take(text_idx[run_idx]),
            "text_hash": block["text_hash"].take(text_idx[run_idx]),
            "start": byte_starts - offsets[text_idx[run_idx]],
            "label": labels[run_idx],
            "bytes": pa.array(excerpts, pa.binary()),
        }
    )
