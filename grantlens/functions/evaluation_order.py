"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters use the computed column instead of inlining it.

    The optimizer pushes a filter below a projection by inlining the projected expression,
    which would parse each document again. It never pushes a filter on a generator's output below it.
    """
    return explode(array(value))
