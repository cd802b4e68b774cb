"""Jobs that analyze role and account trust graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import tags, trust
from grantlens.operators.documents import (
    parse_policies,
    parse_shares,
    get_share_documents,
)
from grantlens.operators.inventory import get_grants_with_relation
from grantlens.plans.common import grants_of
from grantlens.sources.snapshot import Snapshot, read_snapshot


def _build_snapshot_role_graph(
    snapshot: Snapshot, shares: DataFrame | None = None, roles_only: bool = False
) -> trust.RoleGraph:
    return trust.build_role_graph(
        snapshot.attributes, snapshot.resources, snapshot.members, shares, roles_only
    )


def role_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that external principals can reach through role chaining, with the shortest path to each."""
    return trust.reachable_roles(
        _build_snapshot_role_graph(read_snapshot(spark, data_dir), roles_only=True)
    )


def role_chain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trust edge that makes each role externally reachable, and whether it is the only such edge."""
    return trust.find_chain_links(
        _build_snapshot_role_graph(read_snapshot(spark, data_dir), roles_only=True)
    )


def indirect_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that are reported as safe but trust an externally reachable role."""
    return trust.find_indirect_exposure(
        _build_snapshot_role_graph(read_snapshot(spark, data_dir))
    )


def external_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources reachable, directly or through roles, from each external account if compromised."""
    snapshot = read_snapshot(spark, data_dir)
    return trust.compute_blast_radius(
        _build_snapshot_role_graph(
            snapshot, parse_shares(get_share_documents(snapshot))
        )
    )


def role_trust_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles in multi-role trust cycles, which allow a stolen session to be renewed indefinitely."""
    return trust.find_role_cycles(
        _build_snapshot_role_graph(read_snapshot(spark, data_dir), roles_only=True)
    )


def cross_environment_trust(
    spark: SparkSession, data_dir: str, protected: str = "prod"
) -> DataFrame:
    """Find resources in the `protected` environment that trust a role tagged with a lower environment."""
    snapshot = read_snapshot(spark, data_dir)
    return tags.find_cross_environment_trust(
        snapshot.attributes, snapshot.resources, protected
    )


def account_trust_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group member accounts into connected components by role trust. Isolation holds only between components."""
    snapshot = read_snapshot(spark, data_dir)
    grants = get_grants_with_relation(
        snapshot.resources, snapshot.members, parse_policies(snapshot.attributes)
    )
    return trust.find_trust_groups(grants, snapshot.members)


def account_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score accounts by PageRank on the sharing graph. Higher scores indicate more valuable targets."""
    snapshot = read_snapshot(spark, data_dir)
    return trust.compute_influence_rank(
        grants_of(snapshot), snapshot.members, iterations, damping
    )
