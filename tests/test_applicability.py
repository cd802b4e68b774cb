"""Test which accounts a policy statement applies to, using manually derived expected results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from grantlens.plans.policy_review import statement_applicability
from grantlens.sinks.quarantine import QUARANTINE
from grantlens.sources.schemas import DEPLOYED_POLICIES
from grantlens.storage.store import Store
from tests.estate import Estate, allow, deny, policy, role_arn, root

MEMBER, OUTSIDER = "200000000000", "900000000000"
ACCOUNT = "aws:PrincipalAccount"
ARN = "AWS:principalARN"
ORGANIZATION = "aws:PrincipalOrgID"


def allow_anyone_if(operator: str, key: str, value: object) -> dict:
    return allow("*", Condition={operator: {key: value}})


# Each statement with its expected applicability to MEMBER, OUTSIDER, other in-org accounts and other external accounts.
CASES = [
    (deny(root(MEMBER), role_arn("r", OUTSIDER)), "yes maybe no no"),
    (
        {"Effect": "Deny", "NotPrincipal": {"AWS": [MEMBER, role_arn("r", OUTSIDER)]}},
        "no maybe yes yes",
    ),
    ({"Effect": "Allow", "Principal": {"Service": "logs.example"}}, "no no no no"),
    (allow(root("*")), "yes yes yes yes"),
    (allow_anyone_if("StringEquals", ACCOUNT, [OUTSIDER, "*"]), "no yes no no"),
    (
        allow_anyone_if("StringNotEqualsIfExists", "kms:CallerAccount", OUTSIDER),
        "yes no yes yes",
    ),
    (allow_anyone_if("StringLike", ACCOUNT, "9*"), "no yes maybe maybe"),
    (allow_anyone_if("StringLike", ACCOUNT, ["9?", "x*"]), "no no no no"),
    (allow_anyone_if("StringLike", ACCOUNT, "?" * 12), "yes yes yes yes"),
    (allow_anyone_if("StringNotEquals", ACCOUNT, []), "yes yes yes yes"),
    (allow_anyone_if("Null", ACCOUNT, "true"), "no no no no"),
    (allow_anyone_if("ArnEquals", ARN, f"arn:aws:iam::{OUTSIDER}:*"), "no yes no no"),
    (allow_anyone_if("ArnNotLike", ARN, "arn:aws:iam::9*"), "yes no maybe maybe"),
    (allow_anyone_if("ArnLike", ARN, role_arn("ci", "*")), "maybe maybe maybe maybe"),
    (allow_anyone_if("ArnLike", ARN, "arn:aws:sts::*"), "no no no no"),
    (
        allow_anyone_if("StringEqualsIgnoreCase", ARN, role_arn("r", MEMBER).upper()),
        "maybe no no no",
    ),
    (allow_anyone_if("StringEquals", ORGANIZATION, "o-1"), "yes no yes no"),
    (
        allow_anyone_if("StringNotEquals", ORGANIZATION, ["o-1", "o-2"]),
        "no maybe no maybe",
    ),
    (
        allow_anyone_if("StringEqualsIfExists", ORGANIZATION, "o-1"),
        "yes maybe yes maybe",
    ),
    (allow_anyone_if("ForAllValues:StringLike", ORGANIZATION, "*"), "yes yes yes yes"),
    (allow_anyone_if("Null", ORGANIZATION, False), "yes maybe yes maybe"),
    (allow_anyone_if("NoSuchOperator", ACCOUNT, MEMBER), "maybe maybe maybe maybe"),
    (
        allow(MEMBER, Condition={"StringEquals": {"aws:SourceAccount": "7"}}),
        "maybe no no no",
    ),
]


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    estate = Estate(members=("100", MEMBER))
    base_dir = tmp_path_factory.mktemp("applicability")
    resource_id = estate.resource("a", policy(*(statement for statement, _ in CASES)))
    # The second policy is deliberately truncated, and the third references a nonexistent resource.
    deployed = [
        (1, resource_id, policy(None, allow("*"))),
        (2, resource_id, '{"State'),
        (3, -1, policy(allow("5"))),
    ]
    estate.rows[DEPLOYED_POLICIES] = deployed
    applicability = defaultdict(dict)
    for row in statement_applicability(
        spark, estate.write(base_dir / "data"), str(base_dir / "out")
    ).collect():
        applicability[row.source_table, row.statement_no][row.account_id] = row.applies
    return applicability, Store(spark, str(base_dir / "out"))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_statement_applicability(outcome, number):
    expected = dict(
        zip([MEMBER, OUTSIDER, "org", "*"], CASES[number][1].split(), strict=True)
    )
    assert outcome[0]["resource_attribute", number + 1] == expected


def test_evaluates_deployed_policies_and_quarantines_malformed_ones(outcome):
    applicability, output_store = outcome
    assert [
        statement_no
        for table, statement_no in applicability
        if table == DEPLOYED_POLICIES
    ] == [2]
    assert list(applicability[DEPLOYED_POLICIES, 2].values()) == ["yes"] * 4
    assert output_store.read(QUARANTINE).select("table_name", "row_key").collect() == [
        (DEPLOYED_POLICIES, "2")
    ]
