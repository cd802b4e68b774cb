"""Tests with hand-computed results for the jobs that track accounts and exposure over time."""

from __future__ import annotations

from grantlens.model import Access
from grantlens.plans.history import (
    daily_exposure_trend,
    exposure_history,
    time_to_remediate,
    transient_exposure,
)
from grantlens.plans.importing import exposure_drift
from grantlens.plans.quality import import_coverage
from grantlens.plans.sharing import unlisted_members
from grantlens.plans.stages import severity_order
from grantlens.sources.schemas import CRAWL_RECORDS
from grantlens.streaming.exposure import stream_exposure_windows
from grantlens.streaming.ingest import stream_crawl_ingest
from tests.estate import Estate, allow, at, policy, root

PUBLIC = policy(allow("*"))
PRIVATE = policy(allow("100"))


def test_daily_trend_forward_fills_days_without_readings(spark, tmp_path):
    estate = Estate()
    for uri, hours, payload in [
        ("a", 1, PRIVATE),
        ("a", 23, PUBLIC),
        ("b", 24, PUBLIC),
        ("a", 80, PRIVATE),
    ]:
        estate.record(uri, at(hours=hours), payload)
    rows = daily_exposure_trend(spark, estate.write(tmp_path)).collect()
    assert sorted(
        (row.report_day.day, row.access, row.resources, row.day_change) for row in rows
    ) == [
        (1, Access.PUBLIC, 1, 1),
        (2, Access.PUBLIC, 2, 1),
        (3, Access.PUBLIC, 2, 0),
        (4, Access.PRIVATE, 1, 1),
        (4, Access.PUBLIC, 1, -1),
    ]


def test_episode_spans_first_public_to_next_non_public_reading(spark, tmp_path):
    estate = Estate()
    for second, payload in [
        (0, PUBLIC),
        (4, PUBLIC),
        (10, None),
        (20, PUBLIC),
        (40, PRIVATE),
        (50, PUBLIC),
    ]:
        estate.record("a", at(seconds=second), payload)
    estate.record("b", at(seconds=0), PUBLIC)
    estate.record("b", at(seconds=90), None, outcome="deleted")
    assert time_to_remediate(spark, estate.write(tmp_path)).collect() == [
        ("s3", 3, 1, 40.0, 20, 90, 90)
    ]


def test_import_coverage_classifies_account_freshness(spark, tmp_path):
    estate = Estate()
    estate.import_job(at(days=-50), root("200"))
    estate.import_job(None, root("201"))
    estate.import_job(at(hours=-1), root("900"))
    rows = (
        import_coverage(spark, estate.write(tmp_path))
        .select("account_id", "in_org", "freshness")
        .collect()
    )
    expected_members = [
        ("100", True, "fresh"),
        ("200", True, "stale"),
        ("201", True, "never"),
    ]
    assert sorted(rows) == [*expected_members, ("900", False, "fresh")]


def test_unlisted_members_resolve_only_findings_without_other_external_access(
    spark, tmp_path
):
    estate = Estate()
    estate.resource("owned", account="301")
    estate.import_job(None, root("302"))
    estate.rows[CRAWL_RECORDS].append(estate.record(None, None, None, account="302"))
    estate.resource("cleared", policy(allow("301", "302")))
    estate.resource("public", policy(allow("301", "*")), account="200")
    estate.resource("shared", policy(allow("301", "900")))
    rows = unlisted_members(spark, estate.write(tmp_path)).collect()
    assert sorted(rows) == [("301", 1, 0, 0, 3, 2, 1), ("302", 0, 1, 1, 1, 1, 1)]


def test_findings_are_sorted_by_severity_then_arn_byte_order(spark, tmp_path):
    estate = Estate()
    for uri, account in [
        ("a", "100"),
        ("b", "200"),
        ("é", "900"),
        ("c", "900"),
        ("Z", "900"),
        ("d", "*"),
    ]:
        estate.resource(uri, policy(allow(account)))
    rows = (
        severity_order(spark, estate.write(tmp_path)).select("ordinal", "arn").collect()
    )
    assert rows == list(enumerate("dZcéba", start=1))


def test_exposure_drift_classifies_each_change_type(spark, tmp_path):
    estate = Estate()
    changes = {
        "new": ([], ["200"]),
        "resolved": (["900"], []),
        "escalated": (["900"], ["*", "900"]),
        "reduced": (["*"], ["901"]),
        "regranted": (["900", "901"], ["901", "902"]),
        "only members differ": (["900", "200"], ["201", "900"]),
    }
    for uri, (before, after) in changes.items():
        estate.resource(uri, policy(allow(*before)))
        estate.record(uri, at(days=1), policy(allow(*after)))
    rows = exposure_drift(spark, estate.write(tmp_path)).collect()
    assert all(row.arn == row.change_type for row in rows)
    assert {row.arn: (row.added_accounts, row.removed_accounts) for row in rows} == {
        "new": ("", ""),
        "resolved": ("", "900"),
        "escalated": ("", ""),
        "reduced": ("901", ""),
        "regranted": ("902", "900"),
    }


def test_new_version_starts_only_when_grants_change(spark, tmp_path):
    estate = Estate()
    for hour, payload in [
        (7, PUBLIC),
        (0, PUBLIC),
        (1, policy(allow("*", Sid="rewritten"))),
        (3, PRIVATE),
    ]:
        estate.record("a", at(hours=hour), payload)
    rows = (
        exposure_history(spark, estate.write(tmp_path)).orderBy("version_no").collect()
    )
    assert [(row.access, row.records) for row in rows] == [
        (Access.PUBLIC, 2),
        (Access.PRIVATE, 1),
        (Access.PUBLIC, 1),
    ]
    assert [
        row.valid_to and (row.valid_to - row.valid_from).seconds // 3600 for row in rows
    ] == [3, 4, None]


def test_resource_is_flagged_as_flapping_from_third_public_episode(spark, tmp_path):
    estate = Estate()
    for uri, states in {
        "flaps": "+-++-+",
        "closed": "-+--+-",
        "never closed": "-++",
    }.items():
        for minute, state in enumerate(states):
            estate.record(uri, at(minutes=minute), PUBLIC if state == "+" else PRIVATE)
    result_df = transient_exposure(spark, estate.write(tmp_path)).drop(
        "first_opened", "last_closed"
    )
    assert sorted(result_df.collect()) == [
        ("closed", 2, 120, False, False),
        ("flaps", 2, 180, True, True),
    ]


def test_hourly_windows_allow_one_day_of_lateness_and_are_end_exclusive(
    spark, tmp_path
):
    estate = Estate()
    estate.rows[CRAWL_RECORDS].append(estate.record("repeated", at(minutes=59), PUBLIC))
    estate.record("just in time", at(), PRIVATE, received=at(days=1))
    estate.record("late", at(), PUBLIC, received=at(days=1, seconds=1))
    estate.record("next hour", at(hours=1), None)
    result_df = (
        stream_exposure_windows(spark, estate.write(tmp_path))
        .orderBy("window_start")
        .drop("window_start")
    )
    assert result_df.collect() == [("s3", 1, 0, 0, 1, 0, 1), ("s3", 0, 0, 0, 0, 1, 0)]


def test_ingest_deduplicates_and_groups_by_day_and_validation_status(spark, tmp_path):
    estate = Estate()
    estate.rows[CRAWL_RECORDS].append(estate.record("a", at(), "{}"))
    estate.record("b", at(), None, account="200")
    estate.record("c", at(), '"é"', received=at(days=1))
    rows = stream_crawl_ingest(spark, estate.write(tmp_path)).collect()
    assert sorted((day.day, *counts) for day, *counts in rows) == [
        (1, "valid", 2, 2, 2),
        (2, "unreadable", 1, 1, 4),
    ]
