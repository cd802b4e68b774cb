"""Statement-level analysis jobs that explain audit findings and cover cases the audit does not check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import applicability, policy_review
from grantlens.operators.evaluation import RequestContext, evaluate_policies
from grantlens.plans.common import (
    get_report_metadata,
    get_organization_id,
    quarantine_unreadable,
)
from grantlens.sources.files import read_table, table_path
from grantlens.sources.schemas import DEPLOYED_POLICIES
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import open_output


def finding_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source statement of each public or external grant, so the owner knows what to edit."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.get_finding_evidence(
        snapshot.attributes, snapshot.resources, snapshot.members
    )


def exposed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exposed resources per action, since actions such as read and delete carry different risks."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.count_exposed_actions(
        snapshot.attributes, snapshot.resources, snapshot.members
    )


def roles_without_external_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that external principals can assume without an external ID (a confused deputy risk)."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.find_roles_without_external_id(
        snapshot.attributes, snapshot.resources, snapshot.members
    )


def unevaluated_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish fully public resources from those that may be restricted by conditions the audit ignores."""
    snapshot = read_snapshot(spark, data_dir)
    organization = get_report_metadata(snapshot).organization
    return policy_review.find_unevaluated_conditions(
        snapshot.attributes, snapshot.resources, organization
    )


def denied_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely false positives: reported grants overridden by an unconditional Deny on all actions."""
    return policy_review.find_denied_grants(read_snapshot(spark, data_dir).attributes)


def unscoped_service_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service principals that are granted access without a source account restriction."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.find_unscoped_service_principals(
        snapshot.attributes, snapshot.resources
    )


def federated_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trusted identity providers. Without audience and subject checks, all of their users have access."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.audit_federated_trust(snapshot.attributes, snapshot.resources)


def dangling_role_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals that reference roles deleted from an imported account."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.find_dangling_role_principals(
        snapshot.attributes, snapshot.resources
    )


def unclaimed_source_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trusted bucket names that the organization does not own and that anyone could register."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.find_unclaimed_source_buckets(
        snapshot.attributes, snapshot.resources
    )


def statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements by template, so reviewers can approve common templates once and focus on rare ones."""
    snapshot = read_snapshot(spark, data_dir)
    return policy_review.count_statement_templates(
        snapshot.attributes, snapshot.resources
    )


def full_policy_evaluation(
    spark: SparkSession,
    data_dir: str,
    organization: str | None = None,
    context: RequestContext | None = None,
) -> DataFrame:
    """Evaluate access as allowed, denied or conditional for each resource, account and action.

    Unlike the audit, this supports Deny, NotPrincipal, NotAction, NotResource, patterns and all
    condition operators, and distinguishes a bucket from its objects. Conditions remain unresolved unless
    they test the caller, the `organization` ID (taken from the latest import by default), or a key
    supplied in `context`, such as {"aws:SecureTransport": ["true"]}.
    """
    snapshot = read_snapshot(spark, data_dir)
    organization = organization or get_organization_id(snapshot)
    return evaluate_policies(
        snapshot.attributes,
        snapshot.resources,
        snapshot.members,
        organization,
        context or {},
    )


def statement_applicability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each imported or deployed statement as always, never or sometimes applying to each account."""
    snapshot = read_snapshot(spark, data_dir)
    deployed_policies = read_table(
        spark, table_path(data_dir, DEPLOYED_POLICIES), DEPLOYED_POLICIES
    )
    parsed_policies = applicability.parse_bindings(
        snapshot.attributes, deployed_policies
    )
    valid_policies = quarantine_unreadable(
        parsed_policies, open_output(spark, output_dir, "statement_applicability")
    )
    organization = get_organization_id(snapshot)
    return applicability.statement_applicability(
        valid_policies, snapshot.resources, snapshot.members, organization
    )
