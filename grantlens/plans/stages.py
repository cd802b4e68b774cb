"""Individual audit stages, for debugging unexpected or missing findings.

Each job uses the audit's own operators and returns the intermediate result of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, size, to_json

from grantlens.functions import arns, labels, share_lists
from grantlens.functions.json_values import Json
from grantlens.functions.statements import NARROWING_KEYS
from grantlens.model import SHARE_KINDS, Relation
from grantlens.operators import findings, imports, report, statements
from grantlens.operators.documents import (
    parse_policies,
    parse_shares,
    get_policy_documents,
    get_share_documents,
)
from grantlens.operators.ownership import with_relation
from grantlens.plans.common import get_audited_findings, prepare_with_audited_account
from grantlens.sources.snapshot import Snapshot, read_snapshot

IMPORT_COLUMNS = ("id", "end_date", "provider", "principal")
CLASS_COLUMNS = ("table_name", "resource_id", "arn", "access", "rank")

# Selecting the import to audit


def import_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARN and account of the principal that ran each import job."""
    return imports.with_principal(read_snapshot(spark, data_dir).import_jobs).select(
        "id", "principal", "account"
    )


def completed_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed import jobs that belong to a known provider account."""
    snapshot = read_snapshot(spark, data_dir)
    return imports.get_completed_imports(
        snapshot.import_jobs, snapshot.providers
    ).select(*IMPORT_COLUMNS)


def latest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest completed import, which determines the audited account."""
    snapshot = read_snapshot(spark, data_dir)
    return imports.get_latest_import(snapshot.import_jobs, snapshot.providers).select(
        *IMPORT_COLUMNS
    )


def organization_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's organization label for each completed import."""
    organization = labels.organization_label(col("provider")).alias("organization")
    return completed_imports(spark, data_dir).select("id", "provider", organization)


def timestamp_labels(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Return the report's snapshot timestamp label for each completed import, in time zone `zone`."""
    label = labels.time_label(col("end_date"), zone).alias("label")
    return completed_imports(spark, data_dir).select("id", "end_date", label)


# Extracting grants from policies


def arn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account ID from each resource's ARN, used as a fallback when the owner is missing."""
    account = arns.arn_account(col("uri")).alias("account_id")
    return read_snapshot(spark, data_dir).resources.select("id", "uri", account)


def arn_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the region from each resource's ARN."""
    return read_snapshot(spark, data_dir).resources.select(
        "id", "uri", arns.region_field(col("uri")).alias("region")
    )


def policy_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy attributes and their document text."""
    return get_policy_documents(read_snapshot(spark, data_dir).attributes)


def condition_string_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the StringEquals conditions that restrict a statement to specific accounts."""
    return statements.get_account_conditions(
        read_snapshot(spark, data_dir).attributes, "StringEquals"
    )


def condition_arn_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ArnEquals conditions that restrict a statement to specific accounts."""
    return statements.get_account_conditions(
        read_snapshot(spark, data_dir).attributes, "ArnEquals"
    )


def condition_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's distinct StringEquals and ArnEquals account conditions."""
    return statements.get_account_conditions(
        read_snapshot(spark, data_dir).attributes, *NARROWING_KEYS
    )


def condition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode account conditions into one row per ID or ARN."""
    return statements.explode_condition_values(condition_union(spark, data_dir))


def identifier_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ID or ARN in an account condition to an account ID."""
    return condition_values(spark, data_dir).withColumn(
        "account_id", arns.identifier_account(col("value"))
    )


def distinct_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy grants deduplicated by resource and grantee account."""
    return findings.get_policy_grants(
        parse_policies(read_snapshot(spark, data_dir).attributes)
    ).distinct()


def granted_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource IDs with at least one grant. Other resources produce no finding."""
    return distinct_grants(spark, data_dir).select("resource_id").distinct()


def _load_grants_by_relation(
    spark: SparkSession, data_dir: str, relation: str
) -> DataFrame:
    snapshot = read_snapshot(spark, data_dir)
    grants, account = prepare_with_audited_account(
        snapshot, lambda: distinct_grants(spark, data_dir)
    )
    classified_grants = with_relation(
        grants.withColumn("owner_account", lit(account)), snapshot.members
    )
    return classified_grants.filter(col("relation") == relation).select(
        "resource_id", "account_id"
    )


def external_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy grants to accounts outside the organization."""
    return _load_grants_by_relation(spark, data_dir, Relation.EXTERNAL)


def inorg_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy grants to member accounts other than the audited account."""
    return _load_grants_by_relation(spark, data_dir, Relation.IN_ORG)


# Building findings from policy grants


def _summarize_grants(snapshot: Snapshot) -> DataFrame:
    return findings.build_policy_account_lists(
        parse_policies(snapshot.attributes), snapshot.members
    )


def public_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public access flag for each resource ID with grants."""
    return _summarize_grants(read_snapshot(spark, data_dir)).select(
        "resource_id", "is_public"
    )


def _get_non_owner_account_lists(snapshot: Snapshot) -> DataFrame:
    summaries, account = prepare_with_audited_account(
        snapshot, lambda: _summarize_grants(snapshot)
    )
    return findings.exclude_account(
        summaries.select("resource_id", *findings.ACCOUNT_LISTS), lit(account)
    )


def account_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-org and external account lists for each resource ID where either is non-empty."""
    grantee_lists = _get_non_owner_account_lists(read_snapshot(spark, data_dir))
    return findings.stringify_account_lists(
        grantee_lists.filter(size(concat(*findings.ACCOUNT_LISTS)) > 0)
    )


def attach_account_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both account lists per resource ID with grants; they are empty if it has only owner or public grants."""
    return findings.stringify_account_lists(
        _get_non_owner_account_lists(read_snapshot(spark, data_dir))
    )


def resource_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the account lists with ARN, service and type, dropping policies with no matching resource."""
    snapshot = read_snapshot(spark, data_dir)
    policies, account = prepare_with_audited_account(
        snapshot, lambda: parse_policies(snapshot.attributes)
    )
    enriched = findings.build_policy_findings(
        policies, snapshot.resources, snapshot.members, account
    )
    return findings.flatten_findings(enriched, "resource_id").drop("access")


# Building findings from share lists


def _load_share_lists(service: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return get_share_documents(
        read_snapshot(spark, data_dir),
        [kind for kind in SHARE_KINDS if kind.service == service],
    )


def _explode_share_elements(share_documents: DataFrame) -> DataFrame:
    elements = share_documents.withColumn(
        "element", explode(share_lists.list_elements(col("document")))
    )
    grantee = share_lists.element_grantee(Json(col("element")), col("service"))
    return elements.select(
        "provider_type",
        "arn",
        to_json("element").alias("element"),
        grantee.alias("account_id"),
    )


def permission_grantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed grantee of each EC2 snapshot or image permission, or null if it has none."""
    return _explode_share_elements(_load_share_lists("ec2", spark, data_dir))


def wildcard_grantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed grantee of each RDS snapshot share list entry, treating 'all' as the wildcard."""
    return _explode_share_elements(_load_share_lists("rds", spark, data_dir))


def _explode_share_grants(share_documents: DataFrame) -> DataFrame:
    return parse_shares(share_documents).select(
        "provider_type", "arn", explode("grantees").alias("account_id")
    )


def ec2_share_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one grant per valid permission on an EC2 snapshot or image."""
    return _explode_share_grants(_load_share_lists("ec2", spark, data_dir))


def rds_share_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one grant per valid share list entry of an RDS database or cluster snapshot."""
    return _explode_share_grants(_load_share_lists("rds", spark, data_dir))


def share_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each share grantee as in-org or external."""
    snapshot = read_snapshot(spark, data_dir)
    shares, account = prepare_with_audited_account(
        snapshot, lambda: parse_shares(get_share_documents(snapshot))
    )
    entries = findings.count_share_entries(shares, snapshot.members, account)
    return entries.select("provider_type", "arn", "account_id", "in_org")


def share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the grantees of all share kinds into findings."""
    snapshot = read_snapshot(spark, data_dir)
    shares, account = prepare_with_audited_account(
        snapshot, lambda: parse_shares(get_share_documents(snapshot))
    )
    return findings.flatten_findings(
        findings.build_share_findings(shares, snapshot.members, account)
    )


# Building the report from findings


def findings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of policy and share findings, each with its source table."""
    return findings.flatten_findings(
        get_audited_findings(read_snapshot(spark, data_dir)), "table_name"
    )


def access_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's access class and its severity rank."""
    return report.with_ranks(
        get_audited_findings(read_snapshot(spark, data_dir))
    ).select(*CLASS_COLUMNS)


def severity_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the classified findings in report order."""
    return report.in_report_order(access_class(spark, data_dir)).select(
        "ordinal", *CLASS_COLUMNS
    )


def finding_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report row number to its source table and resource ID."""
    return report.in_report_order(access_class(spark, data_dir)).select(
        "ordinal", "table_name", "resource_id", "arn"
    )


def account_list_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's full account lists alongside the truncated labels used in the HTML report."""
    labelled = findings.stringify_account_lists(
        report.with_display_labels(get_audited_findings(read_snapshot(spark, data_dir)))
    )
    return labelled.select(
        "arn", "inorg_accounts", "inorg_label", "external_accounts", "external_label"
    )
