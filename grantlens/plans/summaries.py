"""Jobs that summarize findings for prioritization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import summaries, tags
from grantlens.operators.documents import parse_documents, parse_policies
from grantlens.operators.findings import build_all_findings, build_policy_findings
from grantlens.operators.inventory import get_grants_with_relation
from grantlens.plans.common import get_audited_findings
from grantlens.sources.snapshot import read_snapshot


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by access class and resource type, with subtotals per service and a grand total."""
    return summaries.count_by_type(get_audited_findings(read_snapshot(spark, data_dir)))


def exposure_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by access class, region and service to reveal exposure in overlooked regions."""
    return summaries.count_by_region(
        get_audited_findings(read_snapshot(spark, data_dir))
    )


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by public finding count, then by external finding count."""
    snapshot = read_snapshot(spark, data_dir)
    documents = parse_documents(snapshot).materialized()
    grants = get_grants_with_relation(snapshot.resources, snapshot.members, *documents)
    return summaries.account_scorecard(
        build_all_findings(snapshot, documents, owner=None), grants, snapshot.members
    )


def exposure_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count policy findings by team tag to identify responsible teams and unassigned resources."""
    snapshot = read_snapshot(spark, data_dir)
    findings = build_policy_findings(
        parse_policies(snapshot.attributes),
        snapshot.resources,
        snapshot.members,
        owner=None,
    )
    return summaries.count_by_team(findings, snapshot.attributes)


def sensitive_data_exposure(
    spark: SparkSession, data_dir: str, data_classes: Sequence[str] = ("restricted",)
) -> DataFrame:
    """Return exposed resources tagged as containing sensitive data, with the responsible team."""
    snapshot = read_snapshot(spark, data_dir)
    findings = build_policy_findings(
        parse_policies(snapshot.attributes),
        snapshot.resources,
        snapshot.members,
        owner=None,
    )
    return tags.filter_sensitive_findings(findings, snapshot.attributes, data_classes)
