"""Data quality jobs that validate the report's input."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from grantlens.operators import imports, quality
from grantlens.operators.documents import parse_policies
from grantlens.sources.snapshot import read_snapshot


def snapshot_profile(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Count rows, nulls, distinct values and bytes per column, to compare a snapshot with a copy of it."""
    profile = quality.column_profile(read_snapshot(spark, data_dir, file_format))
    return profile.select(lit(file_format).alias("source_format"), "*")


def snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List defects that distort findings: duplicate keys, malformed documents, orphaned rows and missing fields."""
    return quality.snapshot_defects(read_snapshot(spark, data_dir))


def policy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resources as reported, or omitted because the policy is malformed, missing or has no grants."""
    snapshot = read_snapshot(spark, data_dir)
    return quality.policy_coverage(
        parse_policies(snapshot.attributes), snapshot.resources
    )


def import_coverage(
    spark: SparkSession, data_dir: str, stale_after_hours: int = 168
) -> DataFrame:
    """Return each account's last import time, flagged as stale if it lags the latest by `stale_after_hours`."""
    snapshot = read_snapshot(spark, data_dir)
    stale_after = timedelta(hours=stale_after_hours)
    return imports.compute_import_coverage(
        snapshot.import_jobs, snapshot.providers, snapshot.members, stale_after
    )
