"""Remove passages that occur in an earlier document, using suffix arrays for exact substring matching.

Spark extracts candidate excerpts, deduplicates them, and shards them so that identical passages are
co-located. Each shard's suffix array is built by external induced sorting; adjacent suffixes with a
long enough common prefix identify the duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    unhex,
    xxhash64,
)

from grantlens.llm.arrays import byte_view
from grantlens.llm.corpus import (
    join_lookup,
    configure_session,
    row_key,
    store,
    text_or_empty,
)
from grantlens.llm.excerpts import shared_excerpts
from grantlens.llm.spans import merge_spans, replace_spans
from grantlens.llm.suffix_sorting import Workspace, sort_suffixes
from grantlens.scale.joins import flag_matches, lookup
from grantlens.session import ensure_shared_folder

MIN_BYTES_RANGE = range(8, 10_001)

# Terminates each excerpt in a shard, so no run of one byte value is longer than an excerpt. Never occurs in UTF-8.
_SEPARATOR = b"\xff"
_EXCERPT = np.dtype(
    [("digest", "V16"), ("doc_id", "i8"), ("start", "i8"), ("end", "i8")]
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    max_label_bytes: int = 64 << 20,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Remove from `text` every substring of `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Adds `removed_spans`, the maximal removed UTF-8 byte ranges (`start`, `end`), and `kept_bytes`.
    A span boundary may split a multibyte character. Matches are computed on the original input and
    never cross document boundaries; duplicates within a single document are kept.

    Tasks process about `block_bytes` of text at a time. To handle skew, excerpts that must share a shard
    and together exceed `max_label_bytes` (e.g. those around a line found in every third document) are split
    into individual windows and distributed across all tasks. `workspace` controls where a shard's large
    arrays are stored: by default in the shared folder if it is on a mounted filesystem, otherwise in memory.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row is returned: rows
    with the same `doc_id` are not deduplicated against each other, and a null `doc_id` is excluded from matching.
    Existing output columns are overwritten and other columns are preserved. Empty input yields empty output.
    """
    if min_bytes not in MIN_BYTES_RANGE:
        raise ValueError(
            f"min_bytes must be from {MIN_BYTES_RANGE[0]} to {MIN_BYTES_RANGE[-1]}"
        )
    spark = configure_session(docs.sparkSession)
    workspace = workspace or Workspace(_mounted_shared_folder(spark))
    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    total_bytes = eligible_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )

    derived_cols = {"digest": unhex(md5("bytes")), "length": length("bytes")}
    excerpts = store(
        shared_excerpts(eligible_docs, min_bytes, n_blocks).withColumns(derived_cols)
    )
    label_sizes = excerpts.groupBy("label").agg(F.sum("length").alias("load"))
    flagged = flag_matches(
        excerpts,
        store(label_sizes.filter(col("load") > max_label_bytes).select("label")),
        "hot",
    )
    unique_excerpts = flagged.groupBy("hot", "label", "digest", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicates = _repeats_by_suffix_array(
        unique_excerpts.filter("NOT hot"), min_bytes, n_blocks // 2 + 1, workspace
    )
    duplicates = duplicates.unionByName(
        _repeats_by_single_window(unique_excerpts.filter("hot"), min_bytes)
    )

    spans = store(merge_spans(_spans_in_documents(excerpts, duplicates), "row_key"))
    removed_spans = coalesce("removed_spans", array())
    return (
        join_lookup(docs, row_key(), spans.withColumnRenamed("spans", "removed_spans"))
        .withColumn("removed_spans", removed_spans)
        .withColumn(
            "kept_bytes",
            replace_spans(text_or_empty().cast("binary"), col("removed_spans")),
        )
    )


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    ensure_shared_folder(spark)
    checkpoint_uri = urlparse(spark.sparkContext.getCheckpointDir())
    return unquote(checkpoint_uri.path) if checkpoint_uri.scheme == "file" else None


def _spans_in_documents(excerpts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the spans to remove: an excerpt's `duplicates` in its first document, and all of it in later ones."""
    key = concat_ws(":", "doc_id", "text_hash").alias("row_key")
    start = col("start")
    doc_id_ranges = excerpts.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    copies = lookup(excerpts, doc_id_ranges.filter("first < last"), "digest").filter(
        "doc_id > first"
    )
    originals = excerpts.join(duplicates, ["digest", "doc_id"])
    return copies.select(key, start, (start + col("length")).alias("end")).union(
        originals.select(key, start + col("from"), start + col("to"))
    )


def _repeats_by_suffix_array(
    excerpts: DataFrame, window_size: int, n_shards: int, workspace: Workspace
) -> DataFrame:
    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        text, records = _load_shard(batches, workspace)
        duplicates = _repeated_windows(text, records, window_size, workspace)
        for chunk in workspace.batches(len(text)):
            boundaries = chunk.start + np.flatnonzero(
                np.diff(duplicates[chunk], prepend=0, append=0)
            )
            starts, ends = boundaries[::2], boundaries[1::2]
            matched_records = records[duplicates[starts] - 1]
            yield pa.record_batch(
                {
                    "digest": pa.array(matched_records["digest"].tolist(), pa.binary()),
                    "doc_id": matched_records["doc_id"].copy(),
                    "from": starts - matched_records["start"],
                    "to": ends - matched_records["start"] + window_size - 1,
                }
            )

    shard = pmod(xxhash64("label"), lit(n_shards)).alias("shard")
    shards = excerpts.select(
        shard, "digest", "doc_id", concat("bytes", lit(_SEPARATOR)).alias("bytes")
    )
    return shards.groupBy("shard").applyInArrow(
        find_duplicate_spans, "digest binary, doc_id long, from long, to long"
    )


def _load_shard(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated excerpt bytes and one metadata record per excerpt."""
    text = np.zeros(0, np.uint8)
    records = np.zeros(0, _EXCERPT)
    n_bytes = 0
    n_records = 0
    for batch in batches:
        data, offsets = byte_view(batch["bytes"])
        new_records = np.zeros(len(batch), _EXCERPT)
        new_records["digest"], new_records["doc_id"] = (
            byte_view(batch["digest"])[0].view("V16"),
            batch["doc_id"],
        )
        new_records["start"], new_records["end"] = n_bytes + offsets[
            :-1
        ], n_bytes + offsets[1:] - len(_SEPARATOR)
        text = workspace.extend(text, n_bytes, data)
        records = workspace.extend(records, n_records, new_records)
        n_bytes = n_bytes + len(data)
        n_records = n_records + len(new_records)
    return text[:n_bytes], records[:n_records]


def _repeated_windows(
    text: np.ndarray, records: np.ndarray, window_size: int, workspace: Workspace
) -> np.ndarray:
    """Return the 1-based excerpt index at each window that also occurs under a smaller `doc_id`, and 0 elsewhere."""
    suffix_array, lcp = sort_suffixes(text, 256, window_size, workspace)
    excerpt_ids = workspace.array(len(text), suffix_array.dtype)
    for chunk in workspace.batches(len(records)):
        ids = np.arange(chunk.start, chunk.stop) + 1
        (
            excerpt_ids[records["start"][chunk]],
            excerpt_ids[records["end"][chunk] - window_size + 1],
        ) = (ids, -ids)
    np.cumsum(excerpt_ids, dtype=excerpt_ids.dtype, out=excerpt_ids)

    def iter_matching_windows() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (positions, group ids, doc ids) for windows that match an adjacent suffix array entry."""
        n_groups = 0
        for chunk in workspace.batches(len(text)):
            matches_prev = lcp[chunk] == window_size
            matches_next = np.zeros(chunk.stop - chunk.start, bool)
            matches_next[: len(lcp[1:][chunk])] = lcp[1:][chunk] == window_size
            group_ids = n_groups + np.cumsum(matches_next & ~matches_prev)
            n_groups = group_ids[-1]
            indices = np.flatnonzero(matches_prev | matches_next)
            indices = indices[excerpt_ids.take(suffix_array[chunk][indices]) > 0]
            positions = suffix_array[chunk][indices].astype(np.intp)
            yield positions, group_ids[indices], records["doc_id"][
                excerpt_ids[positions] - 1
            ]

    min_doc_ids = workspace.array(len(text) // 2 + 1, np.int64)
    min_doc_ids[:] = np.iinfo(np.int64).max
    for _, group_ids, doc_ids in iter_matching_windows():
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
    duplicates = workspace.array(len(text), suffix_array.dtype)
    for positions, group_ids, doc_ids in iter_matching_windows():
        duplicate_positions = positions[doc_ids > min_doc_ids[group_ids]]
        duplicates[duplicate_positions] = excerpt_ids[duplicate_positions]
    return duplicates


def _repeats_by_single_window(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Find duplicate spans in excerpts that would overflow a shard. Fixed-length windows can be grouped unsorted."""
    offsets = explode(sequence(lit(0), length("bytes") - window_size)).alias("from")
    content = col("bytes").substr(col("from") + 1, lit(window_size)).alias("content")
    windows = excerpts.select("*", offsets).select("digest", "doc_id", "from", content)
    min_doc_ids = windows.groupBy("content").agg(F.min("doc_id").alias("first"))
    duplicates = lookup(windows, min_doc_ids, "content").filter("doc_id > first")
    return duplicates.select(
        "digest", "doc_id", "from", (col("from") + window_size).alias("to")
    )
