"""Tests for the jobs that report principals, grants, statements and related data quality issues."""

from __future__ import annotations

import json

import pytest

from grantlens.model import EC2_IMAGES, RDS_SNAPSHOTS
from grantlens.plans import grants, policy_review, quality
from grantlens.sources.schemas import ATTRIBUTES, IMPORT_JOBS, MEMBERS, RESOURCES
from tests.estate import Estate, allow, deny, policy, role_arn, root

ROLE = ("iam", "Role")


def test_conditions_restrict_principals_per_statement(spark, tmp_path):
    estate = Estate()
    estate.resource(
        "a",
        policy(
            allow(
                "*",
                Condition={
                    "ArnEquals": {"AWS:SOURCEARN": ["arn:aws:s3:::logs", root("900")]}
                },
            ),
            allow(
                root("900"), "901", Condition={"StringEquals": {"aws:SourceOwner": 900}}
            ),
            deny("902", Condition={"StringLike": {"aws:SourceOwner": "903"}}),
        ),
    )
    data_dir = estate.write(tmp_path)
    principals_df = grants.allowed_principals(spark, data_dir).select(
        "statement_no", "principal", "account_id"
    )
    assert sorted(principals_df.collect()) == [
        (1, "*", "*"),
        (2, "901", "901"),
        (2, root("900"), "900"),
    ]
    accounts_df = grants.condition_accounts(spark, data_dir).select(
        "statement_no", "account_id"
    )
    assert sorted(accounts_df.collect()) == [(1, ""), (1, "900"), (2, "900"), (3, "*")]
    assert sorted(
        grants.effective_grants(spark, data_dir).drop("resource_id").collect()
    ) == [("", 1), ("900", 2)]


def test_share_group_takes_precedence_over_user_id(spark, tmp_path):
    estate = Estate()
    entries = [
        {"Group": "all", "UserId": "900"},
        {"Group": None, "UserId": "200"},
        {"UserId": 200},
        {"UserId": "100"},
    ]
    estate.share(EC2_IMAGES, "a", json.dumps([*entries, {}, None]))
    result_df = grants.share_grants(spark, estate.write(tmp_path)).select(
        "account_id", "entries", "in_org"
    )
    assert sorted(result_df.collect()) == [
        ("*", 1, False),
        ("100", 1, False),
        ("200", 2, True),
    ]


def test_dangling_roles_are_reported_only_for_imported_accounts(spark, tmp_path):
    estate, missing = Estate(), role_arn("gone")
    estate.resource(role_arn("here"), kind=ROLE)
    estate.resource(
        "a",
        policy(
            allow(role_arn("here"), missing, role_arn("unseen", "900")),
            allow(missing),
            deny(missing),
        ),
    )
    result_df = policy_review.dangling_role_principals(
        spark, estate.write(tmp_path)
    ).drop("resource_id")
    assert result_df.collect() == [("a", missing, "100", 2)]


def test_exposed_actions_count_only_public_and_external_grants(spark, tmp_path):
    estate = Estate()
    estate.resource(
        "a",
        policy(
            allow("900", "901", Action=["S3:Get*"]),
            allow("200", Action="s3:DeleteObject"),
        ),
    )
    estate.resource(
        "b",
        policy(allow("900", Action="s3:get*"), allow("*", NotAction="s3:PutObject")),
    )
    assert sorted(
        policy_review.exposed_actions(spark, estate.write(tmp_path)).collect()
    ) == [
        ("s3", "(none)", "public", False, 1, 1),
        ("s3", "s3:get*", "external", True, 2, 2),
    ]


def test_role_is_flagged_if_any_statement_lacks_external_id(spark, tmp_path):
    estate = Estate()
    with_external_id = allow(
        "900", "901", Condition={"StringEquals": {"STS:externalid": "made-up"}}
    )
    empty_external_id = allow("902", Condition={"StringEquals": {"sts:ExternalId": []}})
    estate.resource(
        role_arn("r"),
        policy(with_external_id, empty_external_id, allow("900", "200")),
        kind=ROLE,
    )
    estate.resource("no role", policy(allow("903")))
    result_df = policy_review.roles_without_external_id(
        spark, estate.write(tmp_path)
    ).drop("resource_id", "arn")
    assert sorted(result_df.collect()) == [("900", 1, 1), ("902", 1, 0)]


def test_service_principal_is_unscoped_with_missing_or_wildcard_source(spark, tmp_path):
    def allow_service(service: str, *source_arns: str) -> dict:
        condition = {"ArnLike": {"aws:SourceArn": source_arns}}
        return {
            "Effect": "Allow",
            "Principal": {"Service": service},
            "Condition": condition,
        }

    estate = Estate()
    estate.resource(
        "a",
        policy(
            allow_service("logs", "x"),
            allow_service("sns", "x"),
            allow_service("sns"),
            allow_service("s3", "x", "*"),
        ),
    )
    result_df = policy_review.unscoped_service_principals(spark, estate.write(tmp_path))
    assert sorted(result_df.select("service_principal", "statements").collect()) == [
        ("s3", 1),
        ("sns", 1),
    ]


def test_statement_templates_ignore_accounts_case_and_order(spark, tmp_path):
    estate = Estate()
    estate.resource(
        "a",
        policy(
            allow("900", Action=["s3:B", "s3:a"]),
            allow("*", Action=["s3:a", "s3:b", "S3:A"]),
        ),
    )
    deny_insecure = deny("*", Condition={"Bool": {"aws:SecureTransport": False}})
    estate.resource("b", policy(allow("200", Action=["s3:a", "s3:b"]), deny_insecure))
    assert sorted(
        policy_review.statement_templates(spark, estate.write(tmp_path)).collect()
    ) == [
        ("s3", "Allow", "AWS", "s3:a, s3:b", "", 3, 2, 0.75),
        ("s3", "Deny", "AWS", "", "Bool/aws:securetransport", 1, 1, 0.25),
    ]


def test_policy_coverage_counts_resource_under_first_matching_state(spark, tmp_path):
    estate, non_object_json = Estate(), "[]"
    for policies in (
        [policy(allow("*")), non_object_json],
        [non_object_json, policy()],
        [policy(deny("*"))],
        [None],
        [],
    ):
        estate.resource("a", *policies)
    assert quality.policy_coverage(spark, estate.write(tmp_path)).collect() == [
        ("s3", "Bucket", 5, 1, 1, 1, 2)
    ]


def test_snapshot_integrity_reports_each_defect_type_with_its_key(spark, tmp_path):
    estate = Estate(members=("100", "200", "200"))
    malformed_id = estate.resource("twice", "[]", "")
    null_owner_id = estate.resource("twice", account=None)
    estate.attribute(777, "Tag", "team", '"lost"')
    estate.import_job(None, provider=9)
    estate.share(RDS_SNAPSHOTS, "no list", "{}")
    assert set(quality.snapshot_integrity(spark, estate.write(tmp_path)).collect()) == {
        (MEMBERS, "repeated_key", "200", 2),
        (RESOURCES, "repeated_key", "twice", 2),
        (RESOURCES, "missing_field", str(null_owner_id), 1),
        (ATTRIBUTES, "unreadable", str(malformed_id), 2),
        (ATTRIBUTES, "orphan", "777", 1),
        (IMPORT_JOBS, "orphan", "9", 1),
        (RDS_SNAPSHOTS.table, "unreadable", "no list", 1),
    }
