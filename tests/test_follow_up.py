"""Tests for tracking findings after a review or after the crawler loses access."""

from __future__ import annotations

from grantlens.model import Access
from grantlens.plans.history import crawl_lockouts
from grantlens.plans.reviews import fix_follow_up, stale_acceptances
from grantlens.sources.schemas import CRAWL_RECORDS
from tests.estate import Estate, allow, at, policy

PUBLIC = policy(allow("*"))
PRIVATE = policy(allow("100"))


def test_fix_state_uses_only_records_after_review(spark, tmp_path):
    estate = Estate()
    post_review = {
        "fixed": [PUBLIC, PRIVATE],
        "reopened": [None, PUBLIC],
        "still_open": [PUBLIC],
        "unverified": [],
    }
    for uri, payloads in post_review.items():
        estate.review(uri, at(days=1), "unintended")
        for day, payload in enumerate([PRIVATE, *payloads], start=1):
            estate.record(uri, at(days=day), payload)
    estate.review("accepted after all", at(days=1), "unintended")
    estate.review("accepted after all", at(days=2), "intended")

    states = (
        fix_follow_up(spark, estate.write(tmp_path))
        .select("arn", "fix_state")
        .collect()
    )
    assert dict(states) == {state: state for state in post_review}


def test_lockouts_count_distinct_failures_since_last_successful_read(spark, tmp_path):
    estate = Estate()
    outcomes = {
        "locked": ["denied", "present", "denied", None],
        "back": ["denied", "present"],
        "unseen": ["denied"],
    }
    for uri, attempts in outcomes.items():
        for day, outcome in enumerate(attempts):
            record = estate.record(uri, at(days=day), PUBLIC, outcome)
            estate.rows[CRAWL_RECORDS].append(record)
    estate.record("garbled", at(days=0), PRIVATE)
    # Deliberately truncate the policy to simulate malformed JSON.
    estate.record("garbled", at(days=1), PUBLIC[:-3])
    estate.record("unsupported", at(days=1), None, "denied", kind=("s3", "Other"))

    lockouts_df = crawl_lockouts(spark, estate.write(tmp_path)).select(
        "uri", "last_access", "failed_reads"
    )
    expected = [
        ("garbled", Access.PRIVATE, 1),
        ("locked", Access.PUBLIC, 2),
        ("unseen", None, 1),
    ]
    assert sorted(lockouts_df.collect()) == expected


def test_stale_acceptances_report_accounts_added_since_review(spark, tmp_path):
    estate = Estate()
    # Grantees in the snapshot, the pre-review record (None if there is no record) and the post-review record.
    histories = {
        "unchanged since the crawl": (["100"], ["900"], ["900"]),
        "widened": (["100"], ["900"], ["900", "901", "200", "*"]),
        "back again": (["900"], [], ["900"]),
        "never crawled before": (["900"], None, ["900", "902"]),
    }
    for uri, (imported, reviewed, latest) in histories.items():
        estate.resource(uri, policy(allow(*imported)))
        if reviewed is not None:
            estate.record(uri, at(days=1), policy(allow(*reviewed)))
        estate.review(uri, at(days=2), "intended")
        estate.record(uri, at(days=3), policy(allow(*latest)))

    stale_df = stale_acceptances(spark, estate.write(tmp_path)).select(
        "arn", "added_accounts"
    )
    assert dict(stale_df.collect()) == {
        "widened": "*, 901",
        "back again": "900",
        "never crawled before": "902",
    }
