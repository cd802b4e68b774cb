"""Tests with hand-computed results for the jobs that analyze role and account trust graphs."""

from __future__ import annotations

import pytest

from grantlens.plans import trust
from tests.estate import Estate, allow, policy, role_arn, root

ROLE = ("iam", "Role")
ENTRY, NEAR, FAR, LEFT, RIGHT, ALONE = map(
    role_arn, ("entry", "near", "far", "left", "right", "alone")
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    estate = Estate()
    principals_by_role = {
        ENTRY: ["900"],
        NEAR: [ENTRY, FAR],
        FAR: [NEAR],
        LEFT: [RIGHT],
        RIGHT: [LEFT],
        ALONE: [ALONE],
    }
    for role, principals in principals_by_role.items():
        estate.resource(role, policy(allow(*principals, root("100"))), kind=ROLE)
    estate.resource("looks private", policy(allow(FAR, NEAR, LEFT)))
    estate.resource("open anyway", policy(allow(NEAR, "*")))
    estate.resource("safe", policy(allow(LEFT)))
    return estate.write(tmp_path_factory.mktemp("trust"))


def test_role_chains_follow_role_principals_but_not_account_root_trust(spark, data):
    assert sorted(trust.role_chain_reach(spark, data).collect()) == [
        (ENTRY, 0, ENTRY),
        (FAR, 2, ENTRY),
        (NEAR, 1, ENTRY),
    ]


def test_private_resource_is_exposed_through_nearest_reachable_role(spark, data):
    assert trust.indirect_exposure(spark, data).collect() == [
        ("looks private", NEAR, ENTRY, 2, 2)
    ]


def test_trust_cycles_exclude_self_loops_and_include_unreachable_roles(spark, data):
    assert sorted(trust.role_trust_cycles(spark, data).collect()) == [
        (FAR, FAR, 2, True),
        (LEFT, LEFT, 2, False),
        (NEAR, FAR, 2, True),
        (RIGHT, LEFT, 2, False),
    ]


def test_trust_groups_use_only_role_trust_between_member_accounts(spark, tmp_path):
    estate = Estate(members=("100", "200", "201", "202"))
    for owner, accounts in {
        "100": ["200"],
        "201": ["200", "900", "*"],
        "202": ["900", "*", "202"],
    }.items():
        estate.resource(
            role_arn("r", owner), policy(allow(*accounts)), kind=ROLE, account=owner
        )
    estate.resource("bucket", policy(allow("100")), account="202")
    assert sorted(
        trust.account_trust_groups(spark, estate.write(tmp_path)).collect()
    ) == [
        ("100", "100", 3, 1),
        ("200", "100", 3, 2),
        ("201", "100", 3, 1),
        ("202", "202", 1, 0),
    ]


def test_influence_rank_weights_grantees_by_resource_count(spark, tmp_path):
    estate = Estate()
    estate.resource("a", policy(allow("900", "200")))
    estate.resource("b", policy(allow("900")))
    rows = trust.account_influence_rank(
        spark, estate.write(tmp_path), iterations=1, damping=0.9
    ).collect()
    # Each account gets 1/30 from PageRank teleportation and 6/30 from the two dangling nodes. The owner's 9/30 is split 2:1.
    assert {row.account_id: 30 * row.score for row in rows} == pytest.approx(
        {"100": 7, "200": 10, "900": 13}
    )
