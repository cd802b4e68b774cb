"""Test that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from grantlens.plans.estimates import (
    approx_distinct_grantees,
    approx_policy_size_quantiles,
    frequent_grantees,
)
from grantlens.scale.frequency import frequent_values


@pytest.fixture(params=["sample", "awkward"])
def expected(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_error_bounds(spark, expected):
    groups = defaultdict(list)
    for row in expected.rows("readings"):
        if row["rank"] <= 1:
            day = row["observed_at"].date()
            week = str(day - timedelta(days=day.weekday()))
            for key in (
                (week, row["service"]),
                ("ALL", row["service"]),
                ("ALL", "ALL"),
            ):
                groups[key].append(row)

    estimates = approx_distinct_grantees(spark, expected.data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for week, service, n_records, n_resources, n_grantees in estimates:
        rows = groups[week, service]
        assert n_records == len(rows)
        assert n_resources == pytest.approx(len({row["uri"] for row in rows}), rel=0.05)
        assert n_grantees == pytest.approx(
            len({name for row in rows for name in row["outsider_list"]}), rel=0.05
        )


def test_policy_size_quantiles_are_within_error_bounds(spark, expected):
    service_by_resource = {
        row["resource_id"]: row["service"] or "unknown"
        for row in expected.rows("owned_resources")
    }
    sizes = defaultdict(list)
    for row in expected.rows("policy_attributes"):
        if row["resource_id"] in service_by_resource:
            sizes[service_by_resource[row["resource_id"]]].append(
                len(row["document"].encode())
            )

    estimates = approx_policy_size_quantiles(spark, expected.data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (service, pct) for service in sorted(sizes) for pct in (50, 90, 99)
    ]
    for service, pct, n_policies, quantile in estimates:
        assert n_policies == len(sizes[service]) and quantile in sizes[service]
        assert (
            sum(size < quantile for size in sizes[service])
            <= (pct + 0.5) / 100 * n_policies + 1
        )
        assert (
            sum(size <= quantile for size in sizes[service])
            >= (pct - 0.5) / 100 * n_policies - 1
        )


def test_frequent_grantees_are_within_error_bounds(spark, expected):
    counts = Counter(
        name for row in expected.rows("readings") for name in row["outsider_list"]
    )
    estimates = frequent_grantees(spark, expected.data_dir).collect()
    heavy_hitters = {
        name for name, count in counts.items() if count >= 0.005 * counts.total()
    }
    assert heavy_hitters <= {row.outsider for row in estimates}
    for grantee, estimate, total in estimates:
        assert total == counts.total()
        assert counts[grantee] >= 0.004 * total
        assert abs(estimate - counts[grantee]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 200_000
    value = (
        when(col("id") % 100 == 0, "common")
        .when(col("id") % 400 == 1, "rare")
        .otherwise(F.hex("id"))
    )
    (result,) = frequent_values(
        spark.range(n_rows).select(value.alias("value")), "value", 0.005, 0.001
    ).collect()
    assert (result.value, result.total) == ("common", n_rows)
    assert result.estimate == pytest.approx(n_rows / 100, abs=0.001 * n_rows)
