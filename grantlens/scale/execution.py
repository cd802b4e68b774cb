"""Utilities for materializing DataFrames, running actions concurrently and tuning parallelism."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from grantlens.session import ensure_shared_folder, new_scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write to Parquet so Spark has accurate size statistics for join planning.

    A checkpoint inherits its plan's size estimate, which every join multiplies. In iterative
    algorithms, the estimate quickly grows to millions of digits and stalls query planning.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job
    group, so cancelling the group also cancels them.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_scan_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few input splits to use them.

    Large tables already have enough splits and are returned unchanged to avoid shuffling their text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def sort_prefix(*keys: Column | str) -> Column:
    """Return a hash to prepend to ARN grouping `keys`, speeding up sorts without changing the groups.

    Spark sorts on the first eight bytes of the first key and falls back to full row comparison on
    ties. All ARNs share the same first eight bytes, so they always tie.
    """
    return xxhash64(*keys)
