"""Tests with hand-computed results for the jobs that analyze grants by grantee."""

from __future__ import annotations

import pytest

from grantlens.plans import sharing
from grantlens.sources.schemas import MEMBERS
from tests.estate import Estate, allow, deny, policy, role_arn


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    estate = Estate()
    estate.rows[MEMBERS].append(("201", "SUSPENDED"))
    estate.resource("bucket", policy(allow("900", "901", "200")))
    estate.resource(
        "queue",
        policy(allow("900", "901")),
        policy(allow("900")),
        kind=("sqs", "Queue"),
    )
    estate.resource(
        role_arn("vendor"), policy(allow("900", "901", "*")), kind=("iam", "Role")
    )
    estate.resource("internal", policy(allow("200", "201")))
    estate.resource("private", policy(allow("100")))
    estate.resource("grants nothing", policy(deny("*")))
    estate.resource("of a sibling", policy(allow("100", "900")), account="200")
    return estate.write(tmp_path_factory.mktemp("sharing"))


def test_external_account_reach_counts_only_explicit_grants(spark, data):
    assert sorted(sharing.external_account_reach(spark, data).collect()) == [
        ("900", 4, 1, 2, "iam, s3, sqs", "100"),
        ("901", 3, 1, 1, "iam, s3, sqs", "100"),
    ]


def test_sharing_is_mutual_only_with_grants_in_both_directions(spark, data):
    assert sorted(sharing.cross_account_matrix(spark, data).collect()) == [
        ("100", "200", "in_org", 2, 1, 0, True),
        ("100", "201", "in_org", 1, 1, 0, False),
        ("100", "900", "external", 3, 3, 1, False),
        ("100", "901", "external", 3, 3, 1, False),
        ("200", "100", "in_org", 1, 1, 0, True),
        ("200", "900", "external", 1, 1, 0, False),
    ]


def test_account_departure_newly_exposes_only_resources_without_external_grants(
    spark, data
):
    assert sorted(sharing.account_departure_impact(spark, data).collect()) == [
        ("100", False, 1, 1, 0),
        ("200", False, 2, 1, 1),
        ("201", True, 1, 1, 1),
    ]


def test_backdoor_coverage_is_relative_to_resources_with_grants(spark, data):
    assert sorted(
        sharing.backdoor_sweep(spark, data, min_resources=3, min_coverage=0.6).collect()
    ) == [
        ("100", "900", 3, 3, 5, 0.6, 1),
        ("100", "901", 3, 3, 5, 0.6, 0),
    ]
    assert (
        sharing.backdoor_sweep(
            spark, data, min_resources=3, min_coverage=0.61
        ).collect()
        == []
    )


def test_accounts_with_three_of_four_resources_in_common_are_linked(spark, data):
    assert sharing.linked_external_accounts(spark, data).collect() == [
        ("900", "901", 3, 0.75)
    ]


def test_lookalike_accounts_differ_by_exactly_one_edit(spark, tmp_path):
    estate = Estate(members=("1234", "1239"))
    estate.resource(
        "a",
        policy(allow("1235", "1324", "234", "12344", "2143", "1239")),
        account="1234",
    )
    estate.resource("b", policy(allow("234")), account="1234")
    assert sorted(
        sharing.lookalike_accounts(spark, estate.write(tmp_path)).collect()
    ) == [
        ("12344", "1234", "extra", 1),
        ("1235", "1234", "changed", 1),
        ("1235", "1239", "changed", 1),
        ("1324", "1234", "swapped", 1),
        ("234", "1234", "missing", 2),
    ]
