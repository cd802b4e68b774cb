"""Group near-duplicate documents using MinHash LSH with tensored banding, verifying each edge on full shingle sets.

Classic banding computes separate minhashes for each table. Here each document gets a few half keys, and
every pair of them forms the key of one table (Andoni and Indyk 2006): 24 half keys of 3 minhashes yield
276 tables of 6 from 72 minhashes instead of 1,656. Two documents are candidates if any two half keys
match. The false negative rate is 1 in 28,000 at similarity 0.75 and 1 in a million at 0.8.

Buckets are never expanded into all pairs. Identical sets are first deduplicated into one node. Bucket
members are compared only with the most representative member, the pivot, which connects duplicate groups
of any size. An exact overlap bound then prunes most unconnected candidates, such as texts that only share
a passage. The few that remain are compared with their pivot's other candidates in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from grantlens.llm.arrays import flatten_lists, odd_constants, mix64, to_lists
from grantlens.llm.corpus import configure_session, row_key, unique_column_name, store
from grantlens.llm.words import SHINGLE_WORDS, shingle_sets
from grantlens.scale.graphs import connected_components
from grantlens.scale.joins import lookup

# Approximate maximum number of shingles and nodes in each block of a tile.
BLOCK_SHINGLES = 1 << 19
BLOCK_NODES = 1 << 10
SHINGLES_PER_PRODUCT = 1 << 10

Values = Column | np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH banding parameters. A lower threshold needs more or shorter half keys."""

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    halves: int = 24
    minhashes_per_half: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.halves < 2
            or min(self.shingle_words, self.minhashes_per_half) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, with two halves or more and positive sizes"
            )

    def chance_to_miss(self, similarity: float) -> float:
        """Return the probability that two documents with this similarity do not collide in any LSH table."""
        match_prob = similarity**self.minhashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def is_reached(self, overlap: Values, size: Values, other_size: Values) -> Values:
        """Check whether sets with these sizes and overlap meet the Jaccard threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= (size + other_size) * ratio.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (minimum id in its connected component) and `kept`.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one
    shingle; a null text or one without words has none and matches nothing. The threshold is inclusive.
    Duplicate rows are all returned. A row with a null id is matched normally, but is marked `kept` only
    if its component has no other id. Other columns are ignored, and empty input yields an empty result.
    """
    return _assign_components(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each group's `kept` document with all its columns, deduplicating rows with the same id and text."""
    key_col = unique_column_name(docs, "row_key")
    retained_keys = store(
        _assign_components(docs, config)
        .where("kept")
        .select(col("row_key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(retained_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    configure_session(docs.sparkSession)
    texts = docs.select(row_key().alias("row_key"), "doc_id", "text")
    signatures = store(
        texts.withColumn("signature", _signature(config)).select(
            "row_key", "doc_id", "signature.*"
        )
    )
    nodes = store(_distinct_shingle_sets(signatures))
    candidates = store(_pivot_candidates(nodes))

    candidate_ids = candidates.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_nodes = nodes.join(candidate_ids, "node").select(
        "row_key", "node", "size"
    )
    representatives = texts.join(candidate_nodes, "row_key").dropDuplicates(["row_key"])
    sets = store(
        representatives.select("node", "size", _shingles(config).alias("shingles"))
    )
    components = connected_components(_build_edges(candidates, sets, config))

    assigned = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", F.hex("digest"))
    )
    min_ids = assigned.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    min_id_by_digest = lookup(assigned, min_ids, "component").select(
        "digest", "first_id"
    )
    component_id = coalesce("first_id", "doc_id")
    return lookup(signatures, min_id_by_digest, "digest", "left").select(
        "row_key",
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _shingles(config: SimilarityConfig) -> Column:
    @arrow_udf("array<long>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        return to_lists(shingles.view(np.int64), offsets)

    return shingle_set("text")


def _signature(config: SimilarityConfig) -> Column:
    """Compute the `size`, 128-bit `digest` and MinHash half keys of a text's shingle set."""

    @arrow_udf("struct<size: long, digest: binary, halves: array<long>>")
    def signature(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, config.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        sizes = np.diff(offsets)
        hashes32 = shingles.astype(np.uint32)
        multipliers = odd_constants(config.halves * config.minhashes_per_half).astype(
            np.uint32
        )
        half_keys = np.repeat(odd_constants(config.halves)[:, None], len(texts), axis=1)
        for half_key, key_multipliers in zip(
            half_keys, multipliers.reshape(config.halves, -1), strict=True
        ):
            for multiplier in key_multipliers:
                minhashes = np.minimum.reduceat(
                    hashes32 * multiplier, offsets[:-1][sizes > 0]
                )
                half_key[sizes > 0] = mix64(half_key[sizes > 0] + minhashes)
        keys = to_lists(
            half_keys.T.ravel().view(np.int64), config.halves * np.arange(len(offsets))
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.array(digests, pa.binary()), keys], ["size", "digest", "halves"]
        )

    return signature("text")


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate to one `node` per shingle set, with its minimum id and the key of a representative row."""
    return (
        signatures.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_key").alias("row_key"),
            first("halves").alias("halves"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _pivot_candidates(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's `pivot`, along with its `rank`, with every other `node` in that bucket.

    A half key unique to one node cannot be part of a shared key, so only shared half keys are paired. Nodes
    are ranked by half key frequency, so one node is the pivot of nearly all buckets in a duplicate group.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared = lookup(
        half_keys, half_keys.groupBy("half").count().where("count > 1"), "half"
    )
    rank = shiftleft(F.sum(floor(log2("count"))), 44) + shiftrightunsigned(
        xxhash64("node"), 20
    )
    bucket_keys = (
        store(
            shared.groupBy("node").agg(
                rank.alias("rank"), sort_array(collect_list("half")).alias("halves")
            )
        )
        .select("*", posexplode("halves").alias("place", "first"))
        .select(
            "node",
            "rank",
            "first",
            explode(F.slice("halves", 1, col("place"))).alias("second"),
        )
        .select("node", "rank", xxhash64("first", "second").alias("bucket"))
    )
    # Deduplicate buckets that have the same members.
    members_hash = bit_xor(xxhash64("node")).alias("members")
    buckets = (
        bucket_keys.groupBy("bucket")
        .agg(
            max_by("node", "rank").alias("pivot"),
            F.max("rank").alias("rank"),
            count("*").alias("n"),
            members_hash,
        )
        .where("n > 1")
        .groupBy("pivot", "rank", "n", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_members = lookup(bucket_keys.drop("rank"), buckets, "bucket")
    return (
        bucket_members.where("node != pivot").select("pivot", "rank", "node").distinct()
    )


def _build_edges(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build (`src`, `dst`) edges with the same connectivity as an all-pairs comparison within each bucket."""
    matches = store(_similar_to_pivot(candidates, sets, config))
    endpoints = matches.withColumn("node", explode(array("pivot", "node")))
    clusters = endpoints.groupBy("node").agg(max_by("pivot", "rank").alias("cluster"))
    assigned = lookup(candidates, clusters, "node", "left").withColumn(
        "cluster", coalesce("cluster", "node")
    )
    multi_cluster = (
        assigned.groupBy("pivot")
        .agg((F.min("cluster") != F.max("cluster")).alias("divided"))
        .where("divided")
    )
    unresolved = store(
        lookup(assigned, multi_cluster, "pivot").select("pivot", "node", "cluster")
    )

    edges = matches.select(col("pivot").alias("src"), col("node").alias("dst"))
    if (
        unresolved.isEmpty()
        or (remaining := store(_prune_candidates(unresolved, sets, config))).isEmpty()
    ):
        return edges
    return edges.union(store(_edges_between_clusters(remaining, sets, config)))


def _similar_to_pivot(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pivot_sets = sets.toDF("pivot", "pivot_size", "pivot_shingles")
    overlap = F.size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return (
        lookup(lookup(candidates, sets, "node"), pivot_sets, "pivot")
        .where(config.is_reached(overlap, col("size"), col("pivot_size")))
        .select(*candidates.columns)
    )


def _prune_candidates(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose overlap upper bound could meet the threshold.

    The bound, `reach`, is the number of a node's shingles that also occur in another cluster.
    """
    nodes = candidates.select("node", "cluster").distinct()
    shingles = nodes.join(sets, "node").select(
        "node", "size", "cluster", explode("shingles").alias("shingle")
    )
    shared = (
        shingles.groupBy("shingle")
        .agg((F.min("cluster") != F.max("cluster")).alias("crosses"))
        .where("crosses")
    )
    overlap_bounds = (
        lookup(shingles, shared, "shingle")
        .groupBy("node", "size")
        .agg(count("*").alias("reach"))
    )
    max_overlap = col("reach")
    return lookup(
        candidates,
        overlap_bounds.where(config.is_reached(max_overlap, col("size"), max_overlap)),
        "node",
    )


def _edges_between_clusters(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each pivot's probe nodes with all its candidates, in tiles of one probe block by one candidate block.

    Probes are candidates outside the largest cluster that could match the smallest set. Every missing edge
    has a probe as an endpoint, so the largest cluster is never compared with itself.
    """
    weight = col("size") + BLOCK_SHINGLES // BLOCK_NODES
    probe_flag = col("seeks")
    pivot_stats = (
        candidates.groupBy("pivot", "cluster")
        .agg(F.sum(weight).alias("weight"), F.min("size").alias("size"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "cluster"))["cluster"].alias("largest"),
            F.min("size").alias("least_size"),
        )
    )
    can_match = config.is_reached(col("reach"), col("size"), col("least_size"))
    is_probe = (col("cluster") != col("largest")) & can_match
    flagged = store(
        lookup(candidates, pivot_stats, "pivot").withColumn("seeks", is_probe)
    )
    block_counts = flagged.groupBy("pivot").agg(
        ceil(F.sum(when(probe_flag, weight)) / BLOCK_SHINGLES).alias("rows"),
        ceil(F.sum(weight) / BLOCK_SHINGLES).alias("columns"),
    )

    def assign_blocks(n_blocks_col: str, in_single_block: Column) -> Column:
        hashed_block = array(pmod(xxhash64("node"), n_blocks_col))
        return explode(
            when(in_single_block, hashed_block).otherwise(
                sequence(lit(0), col(n_blocks_col) - 1)
            )
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _edges_in_tile(tile, config)

    return (
        lookup(
            lookup(flagged.drop("size"), block_counts.where("rows > 0"), "pivot"),
            sets,
            "node",
        )
        .withColumn("seeks", explode(array_distinct(array(probe_flag, lit(False)))))
        .withColumn("row", assign_blocks("rows", probe_flag))
        .withColumn("column", assign_blocks("columns", ~probe_flag))
        .groupBy("pivot", "row", "column")
        .applyInArrow(compare_tile, "src long, dst long")
        .distinct()
    )


def _edges_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges connecting all similar clusters. Overlaps are computed as a binary matrix product."""
    is_probe, sizes, clusters = (
        tile[name].to_numpy().copy() for name in ("seeks", "size", "cluster")
    )
    shingles, row_idx = flatten_lists(tile["shingles"])
    shingle_ids, unique_shingles = pd.factorize(shingles)
    reference_cluster = np.zeros(len(unique_shingles), np.int64)
    is_shared = np.zeros(len(unique_shingles), bool)
    reference_cluster[shingle_ids] = clusters[row_idx]
    is_shared[shingle_ids[reference_cluster[shingle_ids] != clusters[row_idx]]] = True
    row_idx = row_idx[is_shared[shingle_ids]]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlaps = np.zeros((is_probe.sum(), (~is_probe).sum()))
    for start in range(0, is_shared.sum(), SHINGLES_PER_PRODUCT):
        incidence = np.zeros((len(tile), SHINGLES_PER_PRODUCT), np.float32)
        in_chunk = (start <= shingle_ids) & (shingle_ids < start + SHINGLES_PER_PRODUCT)
        incidence[row_idx[in_chunk], shingle_ids[in_chunk] - start] = 1
        overlaps += incidence[is_probe] @ incidence[~is_probe].T

    is_similar = config.is_reached(overlaps, sizes[is_probe, None], sizes[~is_probe])
    edges = []
    for probe_idx, match_mask in zip(np.flatnonzero(is_probe), is_similar, strict=True):
        for cluster in set(clusters[~is_probe][match_mask]) - {clusters[probe_idx]}:
            edges.append((clusters[probe_idx], cluster))
            clusters[clusters == cluster] = clusters[probe_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["src", "dst"]
    )
