"""Analyze cross-account sharing and detect anomalous external accounts.

Every function takes rows of the grant inventory and is unaffected by duplicates. Functions that
scan the grants more than once materialize them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from grantlens.functions.labels import format_set
from grantlens.functions.resources import is_role
from grantlens.model import ANYONE, Relation
from grantlens.operators.imports import with_principal
from grantlens.scale.execution import materialize, union_all
from grantlens.scale.joins import flag_matches, lookup
from grantlens.scale.similarity import join_on_single_edit, find_similar_sets


def _is_external() -> Column:
    return col("relation") == Relation.EXTERNAL


def _count_resources() -> Column:
    return count_distinct("arn").alias("resources")


def _count_roles() -> Column:
    return count_distinct(when(is_role(), col("arn"))).alias("roles")


def compute_external_account_reach(grants: DataFrame) -> DataFrame:
    """Summarize the resources, roles, owner accounts and services that each external account can access."""
    external_grants = materialize(grants.filter(_is_external()))
    services = format_set(collect_set("service")).alias("services")
    reach = external_grants.groupBy("account_id").agg(
        _count_resources(), _count_roles(), services
    )
    owner_stats = (
        external_grants.groupBy("account_id", "owner_account")
        .agg(_count_resources())
        .groupBy("account_id")
        .agg(
            count("*").alias("owner_accounts"),
            min_by("owner_account", struct(-col("resources"), "owner_account")).alias(
                "top_owner"
            ),
        )
    )
    return reach.join(owner_stats, "account_id").select(
        "account_id", "resources", "roles", "owner_accounts", "services", "top_owner"
    )


def aggregate_account_pairs(grants: DataFrame) -> DataFrame:
    """Count the shared resources, services and roles per owner and cross-account grantee."""
    return (
        grants.filter(col("relation").isin(*Relation.CROSS_ACCOUNT))
        .groupBy("owner_account", "account_id", "relation")
        .agg(
            _count_resources(),
            count_distinct("service").alias("services"),
            _count_roles(),
        )
    )


def build_cross_account_matrix(grants: DataFrame) -> DataFrame:
    """Return the output of `aggregate_account_pairs` with a `mutual` flag for bidirectional sharing."""
    pair_window = Window.partitionBy(
        least("owner_account", "account_id"), greatest("owner_account", "account_id")
    )
    return aggregate_account_pairs(grants).withColumn(
        "mutual", count("*").over(pair_window) == 2
    )


def top_shared_resources(grants: DataFrame, k: int) -> DataFrame:
    """Return the top `k` resources per service by number of external accounts.

    Spark applies the rank limit in every task before the shuffle, so a large service does not
    cause partition skew.
    """

    def count_accounts(relation: str) -> Column:
        return count_distinct(when(col("relation") == relation, col("account_id")))

    rank = row_number().over(
        Window.partitionBy("service").orderBy(desc("external_count"), "arn")
    )
    return (
        grants.groupBy("service", "arn")
        .agg(
            count_accounts(Relation.EXTERNAL).alias("external_count"),
            count_accounts(Relation.IN_ORG).alias("inorg_count"),
            bool_or(col("relation") == Relation.PUBLIC).alias("is_public"),
        )
        .filter(col("external_count") > 0)
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .select(
            "service",
            col("place").cast("long"),
            "arn",
            "external_count",
            "inorg_count",
            "is_public",
        )
    )


def compute_departure_impact(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Count the in-org resources shared with each member, and how many would be newly exposed if it left."""
    grants = materialize(
        grants.select("arn", "owner_account", "account_id", "relation")
    )
    exposed_arns = grants.filter(col("relation").isin(*Relation.OUTSIDE)).select("arn")
    impact = (
        flag_matches(
            grants.filter(col("relation") == Relation.IN_ORG), exposed_arns, "exposed"
        )
        .groupBy("account_id")
        .agg(
            _count_resources(),
            count_distinct("owner_account").alias("owner_accounts"),
            count_distinct(when(~col("exposed"), col("arn"))).alias("newly_exposed"),
        )
    )
    is_suspended = bool_or(col("account_status").eqNullSafe("SUSPENDED")).alias(
        "suspended"
    )
    return (
        members.groupBy(col("id").alias("account_id"))
        .agg(is_suspended)
        .join(impact, "account_id", "left")
        .fillna(0)
    )


def find_potential_backdoors(
    grants: DataFrame, min_resources: int, min_services: int, min_coverage: float
) -> DataFrame:
    """Find (owner, external account) pairs where the account can access a large fraction of the owner's resources."""
    grants = materialize(grants.drop("provider_type"))
    external_grants = grants.filter(_is_external() & (col("account_id") != ""))
    owner_totals = grants.groupBy("owner_account").agg(
        count_distinct("arn").alias("owner_resources")
    )
    other_owner_counts = external_grants.groupBy("account_id").agg(
        (count_distinct("owner_account") - 1).alias("other_owners")
    )
    candidate_pairs = (
        external_grants.groupBy("owner_account", "account_id")
        .agg(_count_resources(), count_distinct("service").alias("services"))
        .filter((col("resources") >= min_resources) & (col("services") >= min_services))
    )
    high_coverage_pairs = (
        lookup(candidate_pairs, owner_totals, "owner_account")
        .withColumn("coverage", col("resources") / col("owner_resources"))
        .filter(col("coverage") >= min_coverage)
    )
    return lookup(high_coverage_pairs, other_owner_counts, "account_id")


def find_lookalike_accounts(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Find (external account, member) pairs whose ids differ by a single edit, reported in `slip`."""
    external_accounts = (
        grants.filter(_is_external()).groupBy("account_id").agg(_count_resources())
    )
    member_ids = members.select(col("id").alias("member_id")).distinct()
    pairs = join_on_single_edit(
        external_accounts, "account_id", member_ids, "member_id"
    )
    return pairs.select("account_id", "member_id", "slip", "resources")


def find_linked_external_accounts(
    grants: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Find pairs of external accounts that have access to similar sets of resources."""
    account_resources = grants.filter(
        _is_external() & (col("account_id") != "")
    ).select("account_id", "arn")
    pairs = find_similar_sets(
        account_resources.toDF("set", "element"), min_shared, min_similarity
    )
    return pairs.toDF("account_a", "account_b", "shared_resources", "similarity")


def find_unlisted_members(
    grants: DataFrame, resources: DataFrame, jobs: DataFrame, feed: DataFrame
) -> DataFrame:
    """Find external grantees that appear to belong to the organization, and count the false positives they cause.

    A resource counts as cleared if it is exposed only to these accounts.
    """
    outside_grants = grants.filter(col("relation").isin(*Relation.OUTSIDE)).select(
        "arn", "owner_account", "account_id"
    )
    signals = {
        "owned_resources": resources.select("account_id", "uri").distinct(),
        "import_jobs": with_principal(jobs).withColumnRenamed("account", "account_id"),
        "crawl_records": feed.select("account_id", "record_id").distinct(),
    }
    inferred_members = (
        union_all(
            df.select("account_id", lit(signal).alias("sign"))
            for signal, df in signals.items()
        )
        .filter(~col("account_id").isin("", ANYONE))
        .groupBy("account_id")
        .agg(*(count_if(col("sign") == signal).alias(signal) for signal in signals))
    )
    enriched_grants = materialize(
        lookup(outside_grants, inferred_members, "account_id", "left")
    )
    is_unlisted = col("import_jobs").isNotNull()
    cleared_flags = enriched_grants.groupBy("arn").agg(
        bool_and(is_unlisted).alias("cleared")
    )
    return (
        lookup(enriched_grants.filter(is_unlisted), cleared_flags, "arn")
        .groupBy("account_id", *signals)
        .agg(
            count_distinct("arn").alias("granted_resources"),
            count_distinct("owner_account").alias("owner_accounts"),
            count_distinct(when(col("cleared"), col("arn"))).alias("cleared_resources"),
        )
    )
