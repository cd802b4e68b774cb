"""Tests for the jobs that audit policy statements."""

from __future__ import annotations

from grantlens.plans import policy_review
from tests.estate import Estate, allow, deny, policy, role_arn, root

PROVIDER = "arn:aws:iam::100:oidc-provider/ci.example"


def test_subject_check_requires_positive_condition_on_provider_key(spark, tmp_path):
    cases = {
        ("StringEquals", "CI.example:sub", "repo:a"): (True, ""),
        ("StringLike", "ci.example:sub", "repo:a"): (True, ""),
        ("StringLike", "ci.example:sub", "repo:*"): (False, "repo:*"),
        ("StringNotEquals", "ci.example:sub", "repo:a"): (False, ""),
        ("StringEqualsIfExists", "ci.example:sub", "repo:a"): (False, ""),
        ("ForAllValues:StringEquals", "ci.example:sub", "repo:a"): (False, ""),
        ("Null", "ci.example:sub", "false"): (False, ""),
        ("StringEquals", "other.example:sub", "repo:a"): (False, ""),
    }
    estate = Estate()
    for operator, key, value in cases:
        statement = allow(
            Principal={"Federated": PROVIDER}, Condition={operator: {key: value}}
        )
        estate.resource(f"{operator} {key} {value}", policy(statement))
    rows = policy_review.federated_trust(spark, estate.write(tmp_path)).collect()
    assert {
        tuple(row.arn.split()): (row.checks_subject, row.subject_patterns)
        for row in rows
    } == cases
    assert not any(row.checks_audience for row in rows)


def test_source_bucket_is_flagged_unless_owned_or_source_account_is_pinned(
    spark, tmp_path
):
    def make_policy(bucket: str, operator: str = "Bool", owner: str = "100") -> str:
        conditions = {
            "ArnLike": {"aws:SourceArn": f"arn:aws:s3:::{bucket}"},
            operator: {"aws:SourceAccount": owner},
        }
        return policy(allow("*", Condition=conditions))

    estate = Estate()
    estate.resource(
        "arn:aws:s3:::ours", make_policy("ours/*"), make_policy("gone", "StringEquals")
    )
    estate.resource("pattern", make_policy("logs-*"))
    weak_conditions = [
        ("Null", "false"),
        ("StringNotEquals", "900"),
        ("StringEqualsIfExists", "100"),
        ("StringLike", "1*"),
    ]
    estate.resource(
        "loose", *(make_policy("gone", *condition) for condition in weak_conditions)
    )
    rows = (
        policy_review.unclaimed_source_buckets(spark, estate.write(tmp_path))
        .drop("resource_id")
        .collect()
    )
    assert sorted(rows) == [
        ("loose", "arn:aws:s3:::gone", False, 4),
        ("pattern", "arn:aws:s3:::logs-*", True, 1),
    ]


def test_only_unconditional_account_wide_deny_of_all_actions_overrides_grant(
    spark, tmp_path
):
    estate = Estate()
    denies = (
        deny(root("1"), Action="s3:*"),
        deny("2", Action="s3:GetObject"),
        deny(role_arn("r", "3"), Action="*"),
        deny("4", Action="*", Condition={"Bool": {"aws:SecureTransport": False}}),
    )
    partly_denied_id = estate.resource(
        "partly", policy(allow("1", "2", "3", "4")), policy(*denies)
    )
    fully_denied_id = estate.resource(
        "wholly", policy(allow("1", "*"), deny("*", Action="*"), denies[0])
    )
    rows = policy_review.denied_grants(spark, estate.write(tmp_path)).collect()
    assert sorted(rows) == [
        (partly_denied_id, "1", 1),
        (fully_denied_id, "*", 1),
        (fully_denied_id, "1", 2),
    ]


def test_org_limited_requires_own_org_id_on_every_public_statement(spark, tmp_path):
    estate = Estate()
    own_org, other_org = (
        allow("*", Condition={"StringEquals": {"aws:PrincipalOrgID": org_id}})
        for org_id in ("o-1", "o-2")
    )
    for uri, statements in {
        "ours": [own_org],
        "theirs": [own_org, other_org],
        "wide": [own_org, allow("*")],
    }.items():
        estate.resource(uri, policy(*statements))
    rows = policy_review.unevaluated_conditions(spark, estate.write(tmp_path)).collect()
    assert sorted(
        (row.arn, row.open_statements, row.conditional_statements, row.org_limited)
        for row in rows
    ) == [
        ("ours", 0, 1, True),
        ("theirs", 0, 2, False),
        ("wide", 1, 1, False),
    ]
