"""Evaluate documents against heuristic quality rules and record the failures in a bitmask.

The text is scanned once. A metrics table stores each document's metrics and one bit per failed rule,
so applying a policy, comparing policies, or running a rule ablation never rescans the text.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from grantlens.llm.corpus import text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Failure condition of each rule, as a SQL predicate on the metrics. Position determines the bit, so only append.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_other_chars > 40 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "truncated_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "mostly_bullets",
        "truncated_lines",
    ),
)


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    bits = {name: 1 << index for index, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def compute_rule_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `text` metrics and `failure_bits` for each row. Materialize the result before use.

    Null or empty text has all-zero metrics and fails only `too_few_words`. Rows with null or duplicate ids
    are preserved, other columns are ignored, and empty input yields empty output. Runs in O(n log n) time
    for a text of n words.
    """
    failures = (
        when(F.expr(condition), rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    )
    return _measure(docs).withColumn("failure_bits", sum(failures, lit(0).cast("long")))


def violates_policy(policy: Policy) -> Column:
    """Return a boolean column that is true when a metrics row fails any rule in `policy`."""
    return col("failure_bits").bitwiseAND(policy.mask) != 0


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    return metrics.withColumns(
        {"kept": ~violates_policy(policy), "policy_version": lit(policy.version)}
    )


def rule_ablation(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Count, per rule, the failing documents and the documents and words whose outcome depends on that rule alone.

    For a rule in `policy`, the latter are what dropping it would restore; for any other rule, what adding it
    would filter out. Empty input yields empty output.
    """
    mask_counts = metrics.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(rule_mask([name])).alias("bit"))
            for name in RULES
        )
    )
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    is_sole_failure = (
        failure_bits.bitwiseAND(rule_bit.bitwiseOR(policy.mask)) == rule_bit
    )
    return (
        mask_counts.select("*", inline(rules))
        .groupBy("rule", (rule_bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(
                when(failure_bits.bitwiseAND(rule_bit) != 0, col("docs")).otherwise(0)
            ).alias("failing_docs"),
            F.sum(when(is_sole_failure, col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(when(is_sole_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
        )
    )


def _measure(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(SYMBOL),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeat_starts")),
        "n_lines": size(lines),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_other_chars": count_matching_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    return _with_repeat_starts(tokenized).select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )


def _with_repeat_starts(docs: DataFrame) -> DataFrame:
    """Add `repeat_starts`: the sorted start positions of `words` windows that occur more than once, or null if none."""
    words = col("words")
    windows = col("windows")
    sorted_windows = col("ordered")

    def matches_neighbour(window: Column, index: Column) -> Column:
        return window["hash"].isin(
            get(sorted_windows, index - 1)["hash"],
            get(sorted_windows, index + 1)["hash"],
        )

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return (
        docs.withColumn("windows", when(size(words) >= REPEAT_WINDOW, hashes))
        .withColumn(
            "ordered",
            when(size(array_distinct(windows)) < size(windows), sort_array(indexed)),
        )
        .withColumn(
            "repeat_starts",
            sort_array(F.filter(sorted_windows, matches_neighbour)["start"]),
        )
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the ascending `starts`, without double-counting overlaps."""
    increments = transform(
        starts, lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1))
    )
    return coalesce(aggregate(increments, lit(0), lambda acc, x: acc + x), lit(0))
