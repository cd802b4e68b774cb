"""Exact similarity joins that only compare rows sharing a selective blocking key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    overlay,
    pmod,
    reverse,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup
from grantlens.scale.timelines import SlicedTimeline

# Sets that probe the same element are compared in blocks of about this size.
BLOCK_SIZE = 1_000
# Equally frequent elements of one set are ranked in this many slices.
RANK_SLICES = 256
# Prevents floating-point rounding from raising a bound above its exact value.
TOLERANCE = 1e-9


def join_on_single_edit(
    typed_df: DataFrame, typed_col: str, intended_df: DataFrame, intended_col: str
) -> DataFrame:
    """Join rows whose strings in `typed_col` and `intended_col` differ by exactly one edit.

    The `slip` column holds the edit type: a character is 'changed', 'missing' or 'extra' in the typed
    string, or two adjacent characters are 'swapped'. In each case, deleting at most one character from
    each string makes them equal. The join key is therefore the hash of these deletion variants, and
    only strings that share one are compared.

    Spark estimates one variant per string and would broadcast them, although there is one per
    character. A sort-merge join gives each task only its own partition of them, and can spill.
    """
    typed_variants = _generate_deletion_variants(typed_df, typed_col, "typed_place")
    intended_variants = _generate_deletion_variants(
        intended_df, intended_col, "meant_place"
    )
    edit_type = _classify_edit(
        col(typed_col), col(intended_col), greatest("typed_place", "meant_place")
    )
    return (
        typed_variants.join(intended_variants.hint("merge"), "form")
        .select(edit_type.alias("slip"), *typed_df.columns, *intended_df.columns)
        .filter((col(typed_col) != col(intended_col)) & col("slip").isNotNull())
        .distinct()
    )


def _generate_deletion_variants(
    df: DataFrame, text_col: str, position_col: str
) -> DataFrame:
    """Return one row per string and position, where `form` is the hash of the string without that character.

    Position 0 deletes nothing. All positions in a run of equal characters give the same variant, so
    only the first is kept.
    """
    text = col(text_col)
    position = col(position_col)
    return (
        df.withColumn(position_col, explode(sequence(lit(0), length(text))))
        .filter(
            (position <= 1)
            | (substring(text, position, 1) != substring(text, position - 1, 1))
        )
        .withColumn("form", xxhash64(_delete_char(text, position)))
    )


def _classify_edit(typed: Column, intended: Column, position: Column) -> Column:
    """Return the type of the single edit ending at `position` that turns `intended` into `typed`, or null."""
    return (
        when(typed == _delete_char(intended, position), "missing")
        .when(_delete_char(typed, position) == intended, "extra")
        .when(
            _delete_char(typed, position) == _delete_char(intended, position), "changed"
        )
        .when(_transpose_chars(typed, position - 1) == intended, "swapped")
    )


def _delete_char(text: Column, position: Column) -> Column:
    return when(position > 0, overlay(text, lit(""), position, 1)).otherwise(text)


def _transpose_chars(text: Column, position: Column) -> Column:
    return when(
        position > 0, overlay(text, reverse(substring(text, position, 2)), position)
    )


def set_fingerprint(column: str) -> Column:
    """Aggregate distinct values into a digest of the set, without collecting or sorting them."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), column).cast("decimal(38,0)")) for seed in range(2)
    )
    return concat_ws(":", count("*"), *hash_sums)


def find_similar_sets(
    memberships: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Find all set pairs with at least `min_shared` common elements and a Jaccard index of at least `min_similarity`.

    `memberships` has the columns `set` and `element`. The result has `first`, `second`, `shared`
    and `similarity`, with no false negatives. Identical sets are deduplicated before the comparison
    and only expanded into pairs at the end.
    """
    memberships = materialize(memberships.distinct())
    fingerprints = memberships.groupBy("set").agg(
        set_fingerprint("element").alias("content"), count("*").alias("size")
    )
    sets = materialize(fingerprints.filter(col("size") >= min_shared))
    representatives = sets.groupBy("content", "size").agg(
        F.min("set").alias("set"), count("*").alias("copies")
    )
    deduplicated = lookup(memberships, representatives, "set").select(
        col("content").alias("set"), "element", "size"
    )

    identical_pairs = representatives.filter("copies > 1").select(
        "content", "content", "size", lit(1.0)
    )
    small, large = (
        sets.select("content", "set").toDF(side, f"{side}_set")
        for side in ("small", "large")
    )
    pair_cols = ("small_set", "large_set")
    return (
        _find_similar_distinct_sets(deduplicated, min_shared, min_similarity)
        .union(identical_pairs)
        .transform(lookup, small, "small")
        .transform(lookup, large, "large")
        .filter("small != large OR small_set < large_set")
        .select(
            least(*pair_cols).alias("first"),
            greatest(*pair_cols).alias("second"),
            "shared",
            "similarity",
        )
    )


def _find_similar_distinct_sets(
    memberships: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Find the similar (`small`, `large`) pairs among deduplicated sets.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set's elements sorted by ascending
    frequency, two sets that share n elements have their first match while both have at least n left.
    Candidates therefore come from rare elements, and an element found in most sets generates none.
    """
    ranked = materialize(_rank_elements(memberships))
    candidates = _candidates(ranked, min_shared, min_similarity)
    similarity = col("shared") / (col("small_size") + col("large_size") - col("shared"))
    return (
        lookup(candidates, ranked.select(col("set").alias("small"), "element"), "small")
        .join(ranked.select(col("set").alias("large"), "element"), ["large", "element"])
        .groupBy("small", "large", "small_size", "large_size")
        .agg(count("*").alias("shared"))
        .filter((col("shared") >= min_shared) & (similarity >= min_similarity))
        .select("small", "large", "shared", similarity.alias("similarity"))
    )


def _rank_elements(memberships: DataFrame) -> DataFrame:
    """Rank each set's elements by frequency, dropping those that occur in only one set.

    Each row has the element's frequency (`holders`), its set's `size` and the number of elements
    remaining, itself included (`left`).
    """
    frequencies = (
        memberships.groupBy("element")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    rarity = struct("holders", pmod(xxhash64("element"), lit(RANK_SLICES)))
    by_frequency_desc = SlicedTimeline(
        ["set"], [desc("rarity"), "element"], col("rarity")
    )
    shared_elements = lookup(memberships, frequencies, "element").withColumn(
        "rarity", rarity
    )
    return by_frequency_desc.with_running_total(shared_elements, "left", lit(1)).drop(
        "rarity"
    )


def _candidates(ranked: DataFrame, min_shared: int, min_similarity: float) -> DataFrame:
    """Return the (`small`, `large`) candidate pairs that pass the prefix and positional filters."""

    def min_overlap(size: Column, other_size: Column) -> Column:
        overlap = (size + other_size) * (
            min_similarity / (1 + min_similarity)
        ) - TOLERANCE
        return greatest(overlap, lit(min_shared))

    def select_prefixes(side: str, min_other_size: Column, block: Column) -> DataFrame:
        prefix = ranked.filter(col("left") >= min_overlap(col("size"), min_other_size))
        projected = prefix.select("element", block, "set", "size", "left")
        return projected.toDF("element", "block", side, f"{side}_size", f"{side}_left")

    num_blocks = ceil(col("holders") / BLOCK_SIZE)
    small = select_prefixes(
        "small", col("size"), explode(sequence(lit(0), num_blocks - 1))
    )
    large = select_prefixes(
        "large", col("size") * min_similarity, pmod(xxhash64("set"), num_blocks)
    )
    in_size_order = struct("small_size", "small") < struct("large_size", "large")
    can_reach_overlap = least("small_left", "large_left") >= min_overlap(
        col("small_size"), col("large_size")
    )
    prefix_matches = small.join(large, ["element", "block"]).filter(
        in_size_order & can_reach_overlap
    )
    return prefix_matches.select(
        "small", "large", "small_size", "large_size"
    ).distinct()
