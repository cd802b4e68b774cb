"""Fingerprint texts by keeping all shingle hashes below a fixed fraction of the hash range (FracMinHash).

Sketch size grows with text length, and all sketches sample the same shingles. The sketch of a union is
therefore the union of the sketches, and the fraction of one sketch found in another estimates the
containment of one text in the other, even when their lengths differ widely.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    size,
    try_divide,
)

from grantlens.llm.arrays import sizes_to_offsets, to_lists
from grantlens.llm.corpus import configure_session, row_key
from grantlens.llm.words import SHINGLE_WORDS, shingle_sets
from grantlens.scale.joins import flag_matches

DEFAULT_SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Return the full text's 63-bit word shingle hashes in the lowest `fraction` of the range, sorted ascending.

    A text with no hash in that range keeps its minimum hash, so short texts remain distinguishable.
    Identical texts have identical sketches. A null text or one without words has an empty sketch.
    """
    max_hash = _max_hash(fraction)

    @arrow_udf("array<long>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_words)
        hashes = (shingles >> 1).view(np.int64)
        keep_mask = hashes <= max_hash
        keep_mask[offsets[offsets < len(hashes)]] = True
        return to_lists(hashes[keep_mask], sizes_to_offsets(keep_mask)[offsets])

    return scaled_sketch(text)


def with_sketches(
    docs: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Add or replace the `sketch` column, computed from `text` for every row regardless of its id."""
    configure_session(docs.sparkSession)
    return docs.withColumn("sketch", sketch("text", fraction))


def downsample_sketch(
    hashes: Column | str, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Keep only hashes in the lowest `fraction` of the range. This also makes a sketch comparable with a coarser one."""
    return F.filter(hashes, lambda value: value <= _max_hash(fraction))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1.0 if neither has any words."""
    overlap = size(array_intersect(left, right))
    return coalesce(try_divide(overlap, size(left) + size(right) - overlap), lit(1.0))


def containment(
    query: Column | str,
    reference: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`. Return null if none of them were sampled."""
    sampled = downsample_sketch(query, fraction)
    return try_divide(size(array_intersect(sampled, reference)), size(sampled))


def merge_sketches(
    sketches: DataFrame,
    by: Sequence[str] = (),
    fraction: float = DEFAULT_SAMPLE_FRACTION,
) -> DataFrame:
    """Merge the sketches in each group, returning one row per `hash` because a group can be arbitrarily large."""
    return sketches.select(
        *by, explode(downsample_sketch("sketch", fraction)).alias("hash")
    ).distinct()


def estimate_containment(
    sketches: DataFrame, merged: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> DataFrame:
    """Return each distinct document's sampled shingle count (`n_sampled`) and `containment` in a merged sketch."""
    hashes = sketches.select(
        row_key().alias("row_key"),
        "doc_id",
        explode_outer(downsample_sketch("sketch", fraction)).alias("hash"),
    )
    match_rate = try_divide(count_if("found"), count("hash"))
    return (
        flag_matches(hashes, merged.select("hash"), "found")
        .groupBy("row_key", "doc_id")
        .agg(count("hash").alias("n_sampled"), match_rate.alias("containment"))
        .drop("row_key")
    )


def _max_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1
