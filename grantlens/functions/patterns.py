"""Wildcard and IP address range matching for the policy language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    left,
    length,
    like,
    lit,
    lpad,
    regexp_replace,
    right,
    rpad,
    split,
    split_part,
    substring_index,
    transform,
    translate,
    when,
)


def is_pattern(text: Column) -> Column:
    return text.contains("*") | text.contains("?")


def _literal_prefix(pattern: Column) -> Column:
    """Return the text before the first wildcard."""
    return substring_index(substring_index(pattern, "*", 1), "?", 1)


def matches(text: Column, pattern: Column) -> Column:
    """Check whether `text` matches `pattern`, where * matches any number of characters and ? exactly one.

    LIKE compiles a regex for every row, so the common exact and prefix matches use fast paths.
    """
    like_pattern = translate(regexp_replace(pattern, r"[\\%_]", r"\\$0"), "*?", "%_")
    return (
        when(~is_pattern(pattern), text == pattern)
        .when(
            pattern == concat(_literal_prefix(pattern), lit("*")),
            text.startswith(_literal_prefix(pattern)),
        )
        .otherwise(like(text, like_pattern))
    )


def covers(pattern: Column, target: Column) -> Column:
    """Check whether `pattern` fully covers `target`, a literal or pattern. Return null if they may partly overlap."""
    prefix = _literal_prefix(pattern)
    target_prefix = _literal_prefix(target)
    has_wildcard_mismatch = (
        pattern.contains("?") & target.contains("*") & (pattern != target)
    )
    prefixes_overlap = prefix.startswith(target_prefix) | target_prefix.startswith(
        prefix
    )
    may_overlap = is_pattern(target) & when(
        is_pattern(pattern), prefixes_overlap
    ).otherwise(matches(pattern, target))
    return when(matches(target, pattern) & ~has_wildcard_mismatch, True).when(
        ~may_overlap, False
    )


def in_network(address: Column, network: Column) -> Column:
    """Check whether an IPv4 or IPv6 address is in `network`, given as a CIDR range or a single address."""
    address_bits = _address_bits(address)
    network_bits = _address_bits(substring_index(network, "/", 1))
    prefix_length = coalesce(
        split_part(network, lit("/"), lit(2)).try_cast("int"), length(network_bits)
    )
    same_family = length(address_bits) == length(network_bits)
    return same_family & (
        left(address_bits, prefix_length) == left(network_bits, prefix_length)
    )


def _address_bits(address: Column) -> Column:
    """Convert an IP address to a bit string."""

    def groups_to_bits(groups: Column, separator: str, base: int, width: int) -> Column:
        def to_binary(number: Column) -> Column:
            # Truncate to four digits: no valid address group is longer, and conv fails on overflow.
            return lpad(conv(right(number, lit(4)), base, 2), width, "0")

        return array_join(
            transform(array_remove(split(groups, separator), ""), to_binary), ""
        )

    left_bits, right_bits = (
        groups_to_bits(split_part(address, lit("::"), lit(part)), ":", 16, 16)
        for part in (1, 2)
    )
    ipv6_bits = concat(rpad(left_bits, 128 - length(right_bits), "0"), right_bits)
    return when(address.contains(":"), ipv6_bits).otherwise(
        groups_to_bits(address, r"\.", 10, 8)
    )
