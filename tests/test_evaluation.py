"""Tests for full policy evaluation: hand-written cases, condition operators and a brute-force comparison."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from grantlens.functions.conditions import evaluate_clause
from grantlens.plans.policy_review import full_policy_evaluation
from tests.estate import MEMBERS, Estate, allow, deny, policy, role_arn, root

GET, PUT = "s3:getobject", "s3:putobject"
CONTEXT = {"aws:SourceIp": ["10.1.2.3"], "aws:SourceVpce": []}


def allow_read(*principals: str, **elements: object) -> dict:
    return allow(*principals, Action="s3:GetObject", **elements)


def decisions_for_everyone(decision: str) -> dict:
    return {("*", GET): decision, ("(members)", GET): decision}


POLICY_CASES = {
    "named account": ([allow_read(root("900"))], {("900", GET): "allowed"}),
    "public": ([allow_read("*")], decisions_for_everyone("allowed")),
    "denial wins": (
        [allow_read("900"), deny("*", Action="s3:*")],
        {("900", GET): "denied"},
    ),
    "denial of another action": (
        [allow_read("900"), deny("*", Action=PUT)],
        {("900", GET): "allowed"},
    ),
    "denial of one account": (
        [allow_read("*"), deny("900", Action="*")],
        {**decisions_for_everyone("allowed"), ("900", GET): "denied"},
    ),
    "denial of one role": (
        [allow_read("900"), deny(role_arn("r", "900"), Action="*")],
        {("900", GET): "conditional"},
    ),
    "part of a pattern denied": (
        [allow("900", Action="s3:*"), deny("900", Action=PUT)],
        {("900", "s3:*"): "conditional", ("900", PUT): "denied"},
    ),
    "denial of all but one account": (
        [
            allow_read("900", "901"),
            {"Effect": "Deny", "NotPrincipal": {"AWS": root("900")}, "Action": "*"},
        ],
        {("900", GET): "allowed", ("901", GET): "denied"},
    ),
    "all but one account": (
        [{"Effect": "Allow", "NotPrincipal": {"AWS": "900"}, "Action": GET}],
        {**decisions_for_everyone("allowed"), ("900", GET): "not_allowed"},
    ),
    "denial of all but one action": (
        [allow("900", Action=[GET, PUT]), deny("*", NotAction="s3:Get*")],
        {("900", GET): "allowed", ("900", PUT): "denied"},
    ),
    "all but one action": (
        [allow("900", NotAction=PUT)],
        {("900", "*"): "conditional"},
    ),
    "another resource": ([allow_read("900", Resource="elsewhere")], {}),
    "exempt": (
        [allow_read("900"), deny("*", Action="*", NotResource="exempt*")],
        {("900", GET): "allowed"},
    ),
    "organization only": (
        [allow_read("*", Condition={"StringEquals": {"aws:PrincipalOrgID": "o-1"}})],
        {("(members)", GET): "allowed"},
    ),
    "outsiders fenced off": (
        [
            allow_read("200", "900"),
            deny(
                "*",
                Action="*",
                Condition={"StringNotEquals": {"aws:PrincipalOrgID": "o-1"}},
            ),
        ],
        {("200", GET): "allowed", ("900", GET): "denied"},
    ),
    "two keys must both hold": (
        [
            allow_read(
                "*",
                Condition={
                    "StringEquals": {
                        "aws:PrincipalAccount": ["1", "2"],
                        "kms:CallerAccount": "2",
                    }
                },
            )
        ],
        {("2", GET): "allowed"},
    ),
    "some roles of an account": (
        [
            allow_read(
                "*",
                Condition={"ArnLike": {"aws:PrincipalArn": role_arn("ci-*", "900")}},
            )
        ],
        {("900", GET): "conditional"},
    ),
    "a direct caller has no source account": (
        [
            allow_read(
                "*", Condition={"StringEqualsIfExists": {"aws:SourceAccount": "100"}}
            )
        ],
        decisions_for_everyone("conditional"),
    ),
    "account pattern": (
        [
            allow_read(
                "900", "800", Condition={"StringLike": {"aws:PrincipalAccount": "9*"}}
            )
        ],
        {("900", GET): "allowed"},
    ),
    "unknown key": (
        [allow_read("*", Condition={"Bool": {"aws:SecureTransport": True}})],
        decisions_for_everyone("conditional"),
    ),
    "inside the network": (
        [allow_read("*", Condition={"IpAddress": {"aws:SourceIp": "10.0.0.0/8"}})],
        decisions_for_everyone("allowed"),
    ),
    "outside the network": (
        [allow_read("*", Condition={"IpAddress": {"aws:SourceIp": "10.0.0.0/16"}})],
        {},
    ),
    "absent key": (
        [allow_read("*", Condition={"StringEquals": {"aws:SourceVpce": "v"}})],
        {},
    ),
}

# Each case is (operator, request values, policy values, expected result).
OPERATOR_CASES = [
    ("StringEquals", ["a"], ["b", "a"], True),
    ("StringEquals", ["a"], ["A", "*"], False),
    ("StringNotEquals", ["a"], ["b", "a"], False),
    ("StringNotEqualsIgnoreCase", ["a"], ["A"], False),
    ("StringLike", ["a\\b.c"], ["a\\?.*"], True),
    ("StringLike", ["abc"], ["a_*", "%*"], False),
    ("ArnNotLike", [root("1")], [root("*")], False),
    ("NumericLessThan", ["9"], ["10"], True),
    ("NumericGreaterThanEquals", ["1.50"], ["1.5"], True),
    ("NumericNotEquals", ["1"], ["one"], None),
    ("DateLessThan", ["2024-01-01T00:00:00+01:00"], ["2024-01-01"], True),
    ("DateEquals", ["86400"], ["1970-01-02T00:00:00"], True),
    ("DateEquals", ["1970-01-01T01:01+01:00"], ["60"], True),
    ("Bool", ["true"], ["TRUE"], True),
    ("BinaryEquals", ["QQ=="], ["Qg=="], False),
    ("IpAddress", ["192.0.2.129"], ["192.0.2.128/25"], True),
    ("IpAddress", ["192.0.2.1"], ["192.0.2.128/25", "192.0.2.2", "::/0"], False),
    ("NotIpAddress", ["2001:db8::1"], ["2001:DB8:0::/48"], False),
    ("Null", [], ["true"], True),
    ("Null", ["a"], ["true"], False),
    ("StringEquals", [], ["a"], False),
    ("StringNotEquals", [], ["a"], True),
    ("StringEqualsIfExists", [], ["a"], True),
    ("StringEqualsIfExists", ["b"], ["a"], False),
    ("ForAllValues:StringEquals", ["a", "b"], ["a"], False),
    ("ForAllValues:StringEquals", [], ["a"], True),
    ("ForAnyValue:StringNotEquals", ["a", "b"], ["a"], True),
    ("ForAnyValue:StringNotEquals", [], ["a"], False),
    ("StringEquals", None, ["a"], None),
    ("NoSuchOperator", ["a"], ["a"], None),
]


def random_statement(rng: Random) -> dict:
    account_condition = {"aws:PrincipalAccount": rng.sample(["200", "900", "901"], 2)}
    conditions = rng.choice(
        [{}, account_condition, {"aws:PrincipalOrgID": ["o-1"]}, {"other": ["x"]}]
    )
    principals = {"AWS": rng.sample(["*", "100", "200", "900"], 2)}
    return {
        "Effect": rng.choice(["Allow", "Allow", "Deny"]),
        rng.choice(["Principal", "Principal", "NotPrincipal"]): principals,
        "Action": rng.sample([GET, PUT], rng.randint(1, 2)),
        "Condition": {rng.choice(["StringEquals", "StringNotEquals"]): conditions},
    }


def applies(statement: dict, account: str, action: str) -> bool | None:
    principals = (statement.get("Principal") or statement["NotPrincipal"])["AWS"]
    context = {
        "aws:PrincipalAccount": account,
        "aws:PrincipalOrgID": "o-1" if account in MEMBERS else "o-2",
    }
    matches = [
        action in statement["Action"],
        bool({"*", account} & set(principals)) == ("Principal" in statement),
    ]
    for operator, conditions in statement["Condition"].items():
        for key, values in conditions.items():
            matches.append(
                (context[key] in values) == (operator == "StringEquals")
                if key in context
                else None
            )
    return False if False in matches else None if None in matches else True


def evaluate_policy(statements: list[dict], account: str, action: str) -> str:
    allows, denies = (
        {
            applies(stmt, account, action)
            for stmt in statements
            if stmt["Effect"] == effect
        }
        - {False}
        for effect in ("Allow", "Deny")
    )
    if not allows:
        return "not_allowed"
    return (
        "denied"
        if True in denies
        else "allowed" if True in allows and not denies else "conditional"
    )


RANDOM_POLICIES = {
    f"random {seed}": [random_statement(Random(seed * 9 + n)) for n in range(4)]
    for seed in range(80)
}


@pytest.fixture(scope="module")
def decisions(spark, tmp_path_factory):
    estate = Estate()
    for name, statements in {
        **{name: case[0] for name, case in POLICY_CASES.items()},
        **RANDOM_POLICIES,
    }.items():
        estate.resource(name, policy(*statements))
    by_resource = defaultdict(dict)
    for row in full_policy_evaluation(
        spark, estate.write(tmp_path_factory.mktemp("cases")), "o-1", CONTEXT
    ).collect():
        assert (
            by_resource[row.arn].setdefault((row.account_id, row.action), row.decision)
            == row.decision
        )
    return by_resource


@pytest.mark.parametrize("case", POLICY_CASES)
def test_policy_decisions(decisions, case):
    assert decisions[case] == POLICY_CASES[case][1]


def test_decisions_match_brute_force(decisions):
    for name, account, action in product(
        RANDOM_POLICIES, [*MEMBERS, "900", "901", "999"], [GET, PUT]
    ):
        fallback = decisions[name].get(
            ("(members)" if account in MEMBERS else "*", action), "not_allowed"
        )
        assert decisions[name].get((account, action), fallback) == evaluate_policy(
            RANDOM_POLICIES[name], account, action
        )


def test_evaluates_bucket_and_objects_separately_and_defaults_to_imported_org(
    spark, tmp_path
):
    estate = Estate()
    estate.resource(
        "a",
        policy(
            allow_read("900", Resource="a/*"), deny("*", Action="s3:*", Resource="a")
        ),
    )
    estate.resource(
        "b",
        policy(
            allow_read("900", Resource="b"), deny("*", Action="s3:*", Resource="b/*")
        ),
    )
    estate.resource(
        "c",
        policy(
            allow_read("900", Resource="c/open/*"),
            deny("*", Action="*", Resource="c/secret/*"),
        ),
    )
    estate.resource(
        "d",
        policy(
            allow_read(
                "*",
                Resource="d",
                Condition={"StringEquals": {"aws:PrincipalOrgID": "o-1"}},
            )
        ),
    )
    result_df = full_policy_evaluation(spark, estate.write(tmp_path)).select(
        "arn", "target", "account_id", "decision"
    )
    assert sorted(result_df.collect()) == [
        ("a", "contents", "900", "allowed"),
        ("b", "resource", "900", "allowed"),
        ("c", "contents", "900", "conditional"),
        ("d", "resource", "(members)", "allowed"),
    ]


def test_condition_operators(spark):
    schema = "name string, actual array<string>, expected array<string>, holds boolean"
    cases_df = spark.createDataFrame(OPERATOR_CASES, schema)
    result_df = cases_df.withColumn(
        "holds", evaluate_clause(col("name"), col("actual"), col("expected"))
    )
    assert result_df.collect() == OPERATOR_CASES


def test_edge_case_policies_have_one_decision_per_account_and_action(spark, awkward):
    rows = full_policy_evaluation(
        spark, awkward.data_dir, "o-1", {"sts:ExternalId": ["900"]}
    ).collect()
    assert len(
        {(row.resource_id, row.target, row.account_id, row.action) for row in rows}
    ) == len(rows)
    assert {row.decision for row in rows} >= {"allowed", "denied", "conditional"}
    assert min(min(row[-4:]) for row in rows) == 0
