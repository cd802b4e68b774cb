"""Jobs that analyze grants by grantee account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import sharing
from grantlens.plans.common import grants_of
from grantlens.sources.files import read_crawl
from grantlens.sources.snapshot import read_snapshot


def external_account_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each external account's direct grants and identify its top grantor."""
    return sharing.compute_external_account_reach(
        grants_of(read_snapshot(spark, data_dir))
    )


def cross_account_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared resources per owner and grantee account, and flag pairs that share in both directions."""
    return sharing.build_cross_account_matrix(grants_of(read_snapshot(spark, data_dir)))


def top_shared_resources(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` resources per service by number of external accounts with access."""
    return sharing.top_shared_resources(grants_of(read_snapshot(spark, data_dir)), k)


def account_departure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grants that would become external if a member account left and must be revoked first."""
    snapshot = read_snapshot(spark, data_dir)
    return sharing.compute_departure_impact(grants_of(snapshot), snapshot.members)


def backdoor_sweep(
    spark: SparkSession,
    data_dir: str,
    min_resources: int = 5,
    min_services: int = 3,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find potential backdoors: external grantees with access to most of an account's resources across services."""
    grants = grants_of(read_snapshot(spark, data_dir))
    return sharing.find_potential_backdoors(
        grants, min_resources, min_services, min_coverage
    )


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external grantees whose account ID differs from a member's by a single typo."""
    snapshot = read_snapshot(spark, data_dir)
    return sharing.find_lookalike_accounts(grants_of(snapshot), snapshot.members)


def linked_external_accounts(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of external accounts whose grants overlap enough to suggest a common owner."""
    return sharing.find_linked_external_accounts(
        grants_of(read_snapshot(spark, data_dir)), min_shared, min_similarity
    )


def unlisted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts misclassified as external due to an incomplete member list, and the resulting false positives."""
    snapshot = read_snapshot(spark, data_dir)
    crawl_feed = read_crawl(spark, data_dir)
    return sharing.find_unlisted_members(
        grants_of(snapshot), snapshot.resources, snapshot.import_jobs, crawl_feed
    )
