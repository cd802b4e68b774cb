"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from grantlens.functions.access import is_exposed
from grantlens.functions.resources import fill_unknown
from grantlens.functions.times import utc_monday
from grantlens.model import TOTAL
from grantlens.operators.documents import get_policy_documents
from grantlens.operators.ownership import owned_resources
from grantlens.scale.frequency import frequent_values

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def weekly_summaries(readings: DataFrame) -> DataFrame:
    """Count exposed `records` and build HLL sketches of their `resources` and `outsiders` per week and service."""
    outside_grantee = col("outsider")
    return (
        readings.filter(is_exposed(col("access")))
        .select("*", posexplode_outer("outsiders").alias("position", "outsider"))
        .groupBy(
            utc_monday("observed_at").cast("string").alias("week_start"), "service"
        )
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("records"),
            # Hash the values first because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64("uri"), HLL_BITS).alias("resources"),
            hll_sketch_agg(
                when(outside_grantee.isNotNull(), xxhash64(outside_grantee)), HLL_BITS
            ).alias("outsiders"),
        )
    )


def estimate_distinct(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per week and service, per service and overall from any subset of `weekly_summaries`."""
    return (
        summaries.rollup("service", "week_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("resources")).alias("resources_estimate"),
            hll_sketch_estimate(hll_union_agg("outsiders")).alias("outsiders_estimate"),
        )
        .select(
            "week_start",
            "service",
            "records",
            "resources_estimate",
            "outsiders_estimate",
        )
        .fillna(TOTAL)
    )


def estimate_policy_size_quantiles(
    attributes: DataFrame, resources: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the policy size in bytes for each service and percentile (`pct`)."""
    size_quantiles = percentile_approx(
        "size", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_policy_documents(attributes)
        .select("resource_id", octet_length("document").cast("long").alias("size"))
        .join(owned_resources(resources), "resource_id")
        .groupBy(fill_unknown("service"))
        .agg(
            count("*").alias("policies"),
            map_from_arrays(lit(list(percentiles)), size_quantiles).alias("sizes"),
        )
        .select("service", "policies", explode("sizes").alias("pct", "size_bytes"))
        .select("service", "pct", "policies", "size_bytes")
    )


def find_frequent_outside_grantees(
    readings: DataFrame, min_support: float, tolerance: float
) -> DataFrame:
    """Find all outside grantees whose relative frequency reaches `min_support`, and none more than `tolerance` below it."""
    occurrences = readings.select(explode("outsiders").alias("outsider"))
    heavy_hitters = frequent_values(
        occurrences, "outsider", min_support - tolerance / 2, max_error=tolerance / 2
    )
    return heavy_hitters.withColumnRenamed("estimate", "occurrences_estimate")
