"""Evaluate all condition operators of the policy language. A null result means the outcome is unknown."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    lit,
    lower,
    regexp_replace,
    size,
    unix_seconds,
    when,
)

from grantlens.functions.patterns import in_network, matches

Comparison = Callable[[Column, Column], Column]

ORDERINGS: dict[str, Comparison] = {
    "Equals": operator.eq,
    "LessThan": operator.lt,
    "LessThanEquals": operator.le,
    "GreaterThan": operator.gt,
    "GreaterThanEquals": operator.ge,
}


def _parse_number(text: Column) -> Column:
    return text.try_cast("decimal(38,10)")


def _parse_epoch_seconds(text: Column) -> Column:
    """Parse a Unix or ISO 8601 timestamp into epoch seconds, assuming UTC if no time zone is given."""
    with_time = when(text.contains("T"), text).otherwise(concat(text, lit("T00:00")))
    # Spark only accepts a time zone after the seconds field.
    with_seconds = regexp_replace(with_time, r"(T\d\d:\d\d)(?!:)", "$1:00")
    with_zone = concat(
        with_seconds, when(with_time.rlike("T.*[Z+-]"), "").otherwise("Z")
    )
    return coalesce(
        text.try_cast("long"), unix_seconds(with_zone.try_cast("timestamp"))
    )


def _make_comparison(
    convert: Callable[[Column], Column], comparator: Comparison
) -> Comparison:
    return lambda actual, expected: comparator(convert(actual), convert(expected))


# Maps each base operator (no modifiers or negation) to a function comparing a request value with a policy value.
COMPARISONS: dict[str, Comparison] = {
    "StringEquals": operator.eq,
    "StringEqualsIgnoreCase": _make_comparison(lower, operator.eq),
    "StringLike": matches,
    "ArnEquals": matches,
    "ArnLike": matches,
    "BinaryEquals": operator.eq,
    "Bool": _make_comparison(lower, operator.eq),
    "IpAddress": in_network,
    **{
        f"Numeric{name}": _make_comparison(_parse_number, comparator)
        for name, comparator in ORDERINGS.items()
    },
    **{
        f"Date{name}": _make_comparison(_parse_epoch_seconds, comparator)
        for name, comparator in ORDERINGS.items()
    },
}


def base_operator(op_name: Column) -> Column:
    """Strip the set prefix, negation and IfExists suffix from an operator name."""
    return regexp_replace(op_name, "^For(AllValues|AnyValue):|Not|IfExists$", "")


def is_negated(op_name: Column) -> Column:
    return op_name.contains("Not")


def requires_value(op_name: Column) -> Column:
    """Check whether a string or ARN operator requires the key to be present and match a listed value."""
    return op_name.rlike(
        r"\A(ForAnyValue:)?(StringEqualsIgnoreCase|(String|Arn)(Equals|Like))\z"
    )


def compare(op_name: Column, actual: Column, expected: Column) -> Column:
    """Compare a request value with a policy value, ignoring any negation in `op_name`."""
    base_op = base_operator(op_name)
    return coalesce(
        *(
            when(base_op == op, comparator(actual, expected))
            for op, comparator in COMPARISONS.items()
        )
    )


def evaluate_clause(
    op_name: Column,
    actual: Column,
    expected: Column,
    comparator: Comparison | None = None,
) -> Column:
    """Evaluate the request's values for a key against the policy's values using the operator `op_name`.

    `actual` is empty if the key is missing from the request, and null if that is unknown.
    `comparator` overrides the operator's default comparison.
    """

    def satisfies(value: Column) -> Column:
        has_match = exists(
            expected,
            lambda x: (
                comparator(value, x) if comparator else compare(op_name, value, x)
            ),
        )
        return has_match != is_negated(op_name)

    is_missing = size(actual) == 0
    requires_all = op_name.startswith("ForAllValues:") | (
        is_negated(op_name) & ~op_name.startswith("ForAnyValue:")
    )
    # "All match" is equivalent to "none fails", so a single `exists` handles both quantifiers.
    is_satisfied = (
        exists(actual, lambda value: satisfies(value) != requires_all) != requires_all
    )
    return (
        when(
            op_name == "Null",
            exists(expected, lambda x: lower(x) == is_missing.cast("string")),
        )
        .when(is_missing & op_name.endswith("IfExists"), True)
        .otherwise(is_satisfied)
    )
