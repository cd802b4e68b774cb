"""Estimate the most frequent values in a column using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# For a sketch that tracks k values, the count error is at most ERROR_FACTOR * row count / k.
ERROR_FACTOR = 3.5
MERGE_GROUPS = 256
# Spark's sketch tracks at most one million values, so it cannot resolve a smaller fraction of rows.
MIN_HOT_KEY_SHARE = 1e-5


def frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return values whose approximate count (`estimate`) is at least `min_share` of the exact `total`.

    The estimation error is at most `max_error` times the total. Nulls are excluded. Each task
    produces one sketch; sketches are merged in two stages so no single task receives them all.
    """
    max_items = lit(math.ceil(ERROR_FACTOR / max_error))
    sketch = call_function("approx_top_k_accumulate", col(column), max_items)
    partial_sketches = (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
    )
    # Group by a constant so empty input yields no rows; a global combine would fail on empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
        F.sum("n").alias("total"),
    )
    return (
        merged_sketch.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), max_items)),
            "total",
        )
        .filter(col("count") >= col("total") * min_share)
        .select(col("item").alias(column), col("count").alias("estimate"), "total")
    )


def hot_keys(
    df: DataFrame, column: str, min_share: float | None = None, min_rows: int = 2_000
) -> list:
    """Return the keys frequent enough to cause task skew, up to roughly 1 / `min_share` of them.

    By default, a key is hot if its rows alone would fill half of an average shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = min_share or max(0.5 / num_partitions, MIN_HOT_KEY_SHARE)
    frequent_keys = frequent_values(df, column, min_share, max_error=min_share / 2)
    return [
        row[column]
        for row in frequent_keys.filter(col("estimate") >= min_rows).collect()
    ]
