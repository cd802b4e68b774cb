"""Spark session helpers for forcing large-data query plans on small inputs and inspecting those plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.session import configure

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

LARGE_DATA_CONF = {
    **NO_COALESCE_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = configure(spark.newSession())
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`. After `df` has been collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def scanned_rows(df: DataFrame) -> int:
    """Return the total rows output by the Parquet scans of `df`. Collect `df` first, with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def shuffled_bytes(df: DataFrame) -> int:
    """Return the total in-memory size of the data shuffled for `df`. Collect `df` first, with AQE disabled."""
    stack = [df._jdf.queryExecution().executedPlan()]
    total_bytes = 0
    while stack:
        node = stack.pop()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes
