"""Graph analysis of transitive access through role chaining and cross-account trust."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from grantlens.functions.resources import is_role
from grantlens.functions.statements import policy_trust
from grantlens.model import Relation
from grantlens.operators.documents import parse_policies_into
from grantlens.operators.inventory import get_grants_with_relation
from grantlens.operators.ownership import (
    get_member_accounts,
    owned_resources,
    with_membership,
)
from grantlens.operators.sharing import aggregate_account_pairs
from grantlens.scale.execution import run_concurrently, materialize, materialize_all
from grantlens.scale.graphs import (
    breadth_first_search,
    connected_components,
    batched_breadth_first_search,
    assign_node_ids,
    encode_nodes,
    page_rank,
    search_bit,
    strong_components,
)
from grantlens.scale.joins import flag_matches, lookup
from grantlens.scale.numbering import number_rows
from grantlens.scale.similarity import set_fingerprint


@dataclass(frozen=True)
class RoleGraph:
    """A directed role trust graph and its external entry points. Both DataFrames are materialized.

    `links` holds the edges from a role (`src`) to each ARN (`dst`) that explicitly trusts it.
    `openings` holds the public and external grants: `node`, `account_id`, `relation` and a
    `role_grant` flag. In both, `is_role` indicates whether the target ARN is a role.
    """

    links: DataFrame
    openings: DataFrame


def build_role_graph(
    attributes: DataFrame,
    resources: DataFrame,
    members: DataFrame,
    shares: DataFrame | None = None,
    roles_only: bool = False,
) -> RoleGraph:
    """Build the role graph in a single pass over the policies. Parsed `shares` only add entry points.

    With `roles_only`, the graph contains only role-to-role edges and role grants.
    """
    parsed = parse_policies_into(attributes, "trust", policy_trust("document"))
    policies, roles = materialize_all(
        parsed.select("resource_id", "trust.*"),
        resources.filter(is_role()).select("uri").distinct(),
    )
    edges = (
        policies.select("resource_id", explode("principals").alias("src"))
        .join(roles.toDF("src"), "src", "semi")
        .join(owned_resources(resources), "resource_id")
        .select("src", col("arn").alias("dst"))
        .distinct()
    )
    entry_points = (
        get_grants_with_relation(
            resources.filter(is_role()) if roles_only else resources,
            members,
            policies,
            shares,
        )
        .filter(col("relation").isin(*Relation.OUTSIDE))
        .groupBy(col("arn").alias("node"), "account_id", "relation")
        .agg(bool_or(is_role()).alias("role_grant"))
    )

    def with_role_flag(df: DataFrame, arn_col: str) -> DataFrame:
        joined = df.join(
            roles, col(arn_col) == col("uri"), "inner" if roles_only else "left"
        )
        return joined.select(*df.columns, col("uri").isNotNull().alias("is_role"))

    return RoleGraph(
        *materialize_all(
            with_role_flag(edges, "dst"), with_role_flag(entry_points, "node")
        )
    )


def reachable_roles(graph: RoleGraph) -> DataFrame:
    """Return each externally reachable `role_arn` with its nearest `entry_role` and distance in `hops`."""
    entry_roles = (
        graph.openings.filter("role_grant")
        .select("node", col("node").alias("entry_role"))
        .distinct()
    )
    return breadth_first_search(
        graph.links.filter("is_role"), entry_roles
    ).withColumnRenamed("node", "role_arn")


def find_chain_links(graph: RoleGraph) -> DataFrame:
    """Find roles exposed only through role chaining, with the `previous_role` on the shortest path.

    `ways_in` counts incoming edges from other reachable roles. If it is 1, removing that edge removes the exposure.
    """
    reachable = reachable_roles(graph)
    edges = graph.links.filter(col("is_role") & (col("src") != col("dst")))
    predecessors = (
        lookup(edges, reachable.withColumnRenamed("role_arn", "src"), "src")
        .groupBy(col("dst").alias("role_arn"))
        .agg(
            F.min(struct("hops", "entry_role", "src"))["src"].alias("previous_role"),
            count("*").alias("ways_in"),
        )
    )
    return reachable.filter(col("hops") > 0).join(predecessors, "role_arn")


def find_indirect_exposure(graph: RoleGraph) -> DataFrame:
    """Find resources that are not directly exposed but trust an externally reachable role."""
    exposed_nodes = graph.openings.select(col("node").alias("dst")).distinct()
    candidate_edges = lookup(
        graph.links.filter(~col("is_role")), exposed_nodes, "dst", "anti"
    )
    nearest = F.min(struct("hops", "role_arn", "entry_role"))
    return (
        lookup(
            candidate_edges.withColumnRenamed("src", "role_arn"),
            reachable_roles(graph),
            "role_arn",
        )
        .groupBy(col("dst").alias("arn"))
        .agg(
            nearest["role_arn"].alias("via_role"),
            nearest["entry_role"].alias("entry_role"),
            (nearest["hops"] + 1).alias("hops"),
            count("*").alias("exposed_roles"),
        )
    )


def compute_blast_radius(graph: RoleGraph) -> DataFrame:
    """Compute each external account's direct and transitive resource counts and maximum role chain depth.

    A role reachable by many accounts and trusted by many resources would cause a join explosion.
    To avoid this, accounts with the same entry roles form a `cohort` and share one breadth-first
    search (BFS), which visits one representative per group of equivalent ARNs. Each account uses its
    cohort's counts per distance, with its directly granted ARNs moved to distance 0. The searches
    run on numeric node IDs instead of ARNs.
    """
    direct = graph.openings.filter(col("relation") == Relation.EXTERNAL).select(
        "account_id", "node", "is_role"
    )
    entry_roles = lookup(direct, _get_non_leaf_nodes(graph.links), "node", "semi")
    cohorts, representatives, node_ids = run_concurrently(
        direct.sparkSession,
        lambda: _assign_search_cohorts(entry_roles),
        lambda: materialize(_assign_representative_nodes(graph.links)),
        lambda: assign_node_ids(graph.links),
    )
    representatives = representatives.withColumn(
        "visited", col("node") == col("stand_in")
    )
    pruned_edges = graph.links.join(
        representatives.filter("visited"), col("dst") == col("node"), "semi"
    )
    start_nodes, edges, representatives = materialize_all(
        encode_nodes(lookup(entry_roles, cohorts, "account_id"), node_ids, "node")
        .select("pack", "bit", "node")
        .distinct(),
        encode_nodes(pruned_edges, node_ids, "src", "dst"),
        encode_nodes(representatives, node_ids, "stand_in"),
    )
    node_weights = representatives.filter("visited").select(
        col("stand_in").alias("node"), "is_role", "arns"
    )

    indirect = batched_breadth_first_search(edges, start_nodes).filter(col("hops") > 0)
    is_reached_by_cohort = col("searches").bitwiseAND(col("bit")) != 0
    counts_by_depth = (
        lookup(indirect, node_weights, "node")
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .withColumn("bit", search_bit(col("place"))["bit"])
        .filter(is_reached_by_cohort)
        .groupBy("pack", "bit", "hops", "is_role")
        .agg(F.sum("arns").alias("arns"))
    )
    double_counted = (
        lookup(direct, cohorts, "account_id")
        .join(representatives.select("node", "stand_in"), "node")
        .join(indirect.withColumnRenamed("node", "stand_in"), ["pack", "stand_in"])
        .filter(is_reached_by_cohort)
    )

    columns = ("account_id", "hops", "is_role", "arns")
    hops, arn_count = col("hops"), col("arns")
    return (
        direct.withColumns({"hops": lit(0), "arns": lit(1)})
        .select(*columns)
        .union(lookup(cohorts, counts_by_depth, ["pack", "bit"]).select(*columns))
        .union(double_counted.withColumn("arns", lit(-1)).select(*columns))
        .groupBy("account_id", "hops", "is_role")
        .agg(F.sum(arn_count).alias("arns"))
        .groupBy("account_id")
        .agg(
            F.sum(when(hops == 0, arn_count)).alias("direct_resources"),
            F.sum(arn_count).alias("reachable_resources"),
            F.sum(when(col("is_role"), arn_count).otherwise(0)).alias(
                "reachable_roles"
            ),
            F.max(when(arn_count > 0, hops)).alias("max_hops"),
        )
    )


def _assign_search_cohorts(entry_roles: DataFrame) -> DataFrame:
    """Assign each `account_id` a BFS batch (`pack`) and `bit`, shared by accounts with the same entry roles."""
    cohorts = materialize(
        entry_roles.groupBy("account_id").agg(set_fingerprint("node").alias("cohort"))
    )
    cohort_ids = number_rows(cohorts.select("cohort").distinct(), ["cohort"], "number")
    return lookup(cohorts, cohort_ids, "cohort").withColumns(search_bit(col("number")))


def _get_non_leaf_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with at least one outgoing edge."""
    return edges.select(col("src").alias("node")).distinct()


def _assign_representative_nodes(edges: DataFrame) -> DataFrame:
    """Map each destination `node` to its group's representative (`stand_in`) and size (`arns`).

    Leaf nodes that trust the same roles are always reached together, so the smallest represents the group.
    """
    group_keys = ("is_role", "trusted", "unique_node")
    targets = (
        edges.groupBy(col("dst").alias("node"), "is_role")
        .agg(set_fingerprint("src").alias("trusted"))
        .transform(flag_matches, _get_non_leaf_nodes(edges), "leads_on")
        .withColumn("unique_node", when(col("leads_on"), col("node")))
    )
    node_groups = targets.groupBy(*group_keys).agg(
        F.min("node").alias("stand_in"), count("*").alias("arns")
    )
    return lookup(targets, node_groups, group_keys).select(
        "node", "is_role", "stand_in", "arns"
    )


def find_role_cycles(graph: RoleGraph) -> DataFrame:
    """Find roles in role assumption cycles and flag those that are externally reachable."""
    components, reachable = run_concurrently(
        graph.links.sparkSession,
        lambda: strong_components(graph.links.filter("is_role")),
        lambda: reachable_roles(graph),
    )
    return (
        _with_component_size(components, "ring_id", "ring_size")
        .filter(col("ring_size") > 1)
        .withColumnRenamed("node", "role_arn")
        .transform(flag_matches, reachable.select("role_arn"), "reachable_from_outside")
    )


def _with_component_size(
    components: DataFrame, id_col: str, size_col: str
) -> DataFrame:
    """Replace each node's `component` label with the component's smallest node and its size."""
    summary = components.groupBy("component").agg(
        F.min("node").alias(id_col), count("*").alias(size_col)
    )
    return lookup(components, summary, "component").drop("component")


def find_trust_groups(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each member account to its connected component in the in-organization role trust graph."""
    endpoint_cols = ("owner_account", "account_id")
    edges = materialize(
        grants.filter(is_role() & (col("relation") == Relation.IN_ORG))
        .transform(with_membership, members, "owner_account")
        .filter("in_org")
        .select(
            least(*endpoint_cols).alias("src"), greatest(*endpoint_cols).alias("dst")
        )
        .distinct()
    )
    degrees = (
        edges.select("src")
        .union(edges.select("dst"))
        .groupBy("src")
        .count()
        .toDF("node", "neighbours")
    )
    components = _with_component_size(
        connected_components(edges), "group_id", "group_size"
    ).join(degrees, "node")
    return (
        get_member_accounts(members)
        .join(components.withColumnRenamed("node", "account_id"), "account_id", "left")
        .withColumn("group_id", coalesce("group_id", "account_id"))
        .fillna({"group_size": 1, "neighbours": 0})
    )


def compute_influence_rank(
    grants: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each account's PageRank `score`, with edges directed from owners to grantees."""
    edges = (
        aggregate_account_pairs(grants)
        .select("owner_account", "account_id", "resources")
        .toDF("src", "dst", "weight")
    )
    scores = page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "account_id"
    )
    return with_membership(scores, members).select("account_id", "in_org", "score")
