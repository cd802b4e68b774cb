"""Consecutive row numbers without a window that would shuffle all rows, or a whole group, to one task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup

# monotonically_increasing_id stores a row's position in this many low bits and its partition ID in the upper bits.
POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1, sorted by `order_by`. The result is materialized in that order.

    The rows are range-sorted and counted per partition; only those counts are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, POSITION_BITS).cast("int")
    position = col(output_col).bitwiseAND((1 << POSITION_BITS) - 1)

    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(output_col, offset + position)


def number_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each key's rows from 1, sorted by `order_by`. A hot key spans multiple partitions."""
    numbered = number_rows(df, [key, *order_by], output_col)
    offsets = numbered.groupBy(key).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered, offsets, key)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )
