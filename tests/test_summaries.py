"""Tests with hand-computed results for the jobs that aggregate, label, queue and sample findings."""

from __future__ import annotations

import hashlib

import pytest

from grantlens.model import RDS_SNAPSHOTS, Access
from grantlens.plans.reviews import open_findings, review_sample
from grantlens.plans.summaries import exposure_by_region, exposure_by_team
from tests.estate import Estate, allow, at, policy

QUEUE = "arn:aws:sqs:eu-west-1:100:jobs"
BACKUP = "arn:aws:rds:eu-west-1:100:snapshot:nightly"


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    estate = Estate()
    estate.resource("site", policy(allow("*")), tags={"Team": " Web "})
    estate.resource(
        QUEUE,
        policy(allow(*map(str, range(900, 910)))),
        kind=("sqs", "Queue"),
        tags={"team": "web"},
    )
    estate.resource(
        "internal", policy(allow("201", "200")), tags={"team": "old", "TEAM": "data"}
    )
    estate.resource("private", policy(allow("100")), tags={"team": " "})
    estate.share(RDS_SNAPSHOTS, BACKUP, '["900"]')
    for day, verdict in enumerate(["unintended", "intended", "unsure"]):
        estate.review("site", at(days=day), verdict)
    estate.review(QUEUE, at(days=1), "unintended")
    return estate.write(tmp_path_factory.mktemp("findings"))


def test_findings_without_region_are_grouped_together(spark, data):
    assert sorted(exposure_by_region(spark, data).collect()) == [
        ("", "s3", 3, 1, 0, 1, 1),
        ("eu-west-1", "rds", 1, 0, 1, 0, 0),
        ("eu-west-1", "sqs", 1, 0, 1, 0, 0),
    ]


def test_uses_latest_team_tag_ignoring_case_and_whitespace(spark, data):
    assert sorted(exposure_by_team(spark, data).collect()) == [
        ("(untagged)", 1, 0, 0, 0, 1, 1),
        ("data", 1, 0, 0, 1, 0, 1),
        ("web", 2, 1, 1, 0, 0, 1),
    ]


def test_latest_conclusive_review_determines_whether_finding_is_open(spark, data):
    open_findings_df = open_findings(spark, data).select(
        "ordinal", "arn", "review_state"
    )
    assert sorted(open_findings_df.collect()) == [
        (2, BACKUP, "undecided"),
        (3, QUEUE, "confirmed"),
    ]


def test_sampled_findings_are_weighted_by_stratum_size(spark, tmp_path):
    estate = Estate()
    for uri in "abcdeaa":
        estate.resource(uri, policy(allow("*")))
    estate.resource("f", policy(allow("100")))
    first_uri, second_uri, *_ = sorted(
        "abcde", key=lambda uri: hashlib.sha256(f"audit:{uri}".encode()).digest()
    )
    assert sorted(review_sample(spark, estate.write(tmp_path), k=2).collect()) == [
        ("s3", Access.PRIVATE, 1, "f", 1, 1.0),
        ("s3", Access.PUBLIC, 1, first_uri, 5, 2.5),
        ("s3", Access.PUBLIC, 2, second_uri, 5, 2.5),
    ]
