"""Approximate aggregation jobs that use fixed-size sketches with a small, bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import sketches
from grantlens.operators.crawl import readings
from grantlens.sources.files import read_crawl
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import open_output

WEEKLY_SUMMARIES = "weekly_summaries"


def approx_distinct_grantees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable weekly sketches and use them to estimate distinct exposed resources and external grantees."""
    classified_readings = readings(
        read_crawl(spark, data_dir), read_snapshot(spark, data_dir).members
    )
    with open_output(spark, output_dir, "approx_distinct_grantees") as output:
        output.replace(WEEKLY_SUMMARIES, sketches.weekly_summaries(classified_readings))
    return sketches.estimate_distinct(output.read(WEEKLY_SUMMARIES))


def approx_policy_size_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate policy size percentiles per service to give early warning of approaching size limits."""
    snapshot = read_snapshot(spark, data_dir)
    return sketches.estimate_policy_size_quantiles(
        snapshot.attributes, snapshot.resources, percentiles
    )


def frequent_grantees(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, margin: float = 0.001
) -> DataFrame:
    """Find grantees with at least `min_share` of all external grants in the feed, with estimated counts."""
    classified_readings = readings(
        read_crawl(spark, data_dir), read_snapshot(spark, data_dir).members
    )
    return sketches.find_frequent_outside_grantees(
        classified_readings, min_share, margin
    )
