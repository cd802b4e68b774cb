"""Aggregate finding counts by type, region, account and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from grantlens.functions.access import class_counts
from grantlens.functions.arns import region_field
from grantlens.functions.resources import fill_unknown
from grantlens.model import TOTAL, Relation
from grantlens.operators.ownership import get_member_accounts
from grantlens.operators.tags import pivot_resource_tags
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup
from grantlens.scale.timelines import SlicedTimeline

UNTAGGED = "(untagged)"


def count_by_type(findings: DataFrame) -> DataFrame:
    """Count findings by access class per resource type, with service subtotals and a grand total."""
    level = (
        when(col("service").isNull(), "all")
        .when(col("provider_type").isNull(), "service")
        .otherwise("type")
    )
    exposed_ratio = (col("public_count") + col("external_count")) / col("findings")
    return (
        findings.select(
            fill_unknown("service"), fill_unknown("provider_type"), "access"
        )
        .rollup("service", "provider_type")
        .agg(*class_counts())
        .select(level.alias("summary_level"), "*", exposed_ratio.alias("exposed_share"))
        .fillna(TOTAL)
    )


def count_by_region(findings: DataFrame) -> DataFrame:
    """Count findings by access class per region and service. Global resources have the region ''."""
    return findings.groupBy(
        region_field(col("arn")).alias("region"), fill_unknown("service")
    ).agg(*class_counts())


def count_by_owner(findings: DataFrame) -> DataFrame:
    """Count findings by access class per owner `account_id`."""
    return findings.groupBy(col("owner_account").alias("account_id")).agg(
        *class_counts()
    )


def account_scorecard(
    findings: DataFrame, grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the access class counts, external grantee count and `risk_rank` of each member or owner account."""
    external_grantee_counts = (
        grants.filter(col("relation") == Relation.EXTERNAL)
        .groupBy("owner_account")
        .agg(count_distinct("account_id").alias("external_grantees"))
        .withColumnRenamed("owner_account", "account_id")
    )
    scorecards = materialize(
        get_member_accounts(members)
        .withColumn("in_org", lit(True))
        .join(
            count_by_owner(findings).join(
                external_grantee_counts, "account_id", "left"
            ),
            "account_id",
            "full",
        )
        .fillna(False)
        .fillna(0)
    )
    return lookup(
        scorecards, _compute_risk_ranks(scorecards), ["public_count", "external_count"]
    )


def _compute_risk_ranks(scorecards: DataFrame) -> DataFrame:
    """Rank the distinct (`public_count`, `external_count`) pairs. Most accounts tie, so the sort is small."""
    tie_counts = scorecards.groupBy("public_count", "external_count").agg(
        count("*").alias("tied")
    )
    risk_window = SlicedTimeline(
        [], [desc("public_count"), desc("external_count")], col("public_count")
    )
    return risk_window.with_running_total(
        tie_counts, "ahead_or_tied", col("tied")
    ).select(
        "public_count",
        "external_count",
        (col("ahead_or_tied") - col("tied") + 1).alias("risk_rank"),
    )


def count_by_team(policy_findings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the access class counts and the number of distinct owner accounts per team tag."""
    return (
        policy_findings.join(
            pivot_resource_tags(attributes, team="team"), "resource_id", "left"
        )
        .fillna({"team": UNTAGGED})
        .groupBy("team")
        .agg(*class_counts(), count_distinct("owner_account").alias("owner_accounts"))
    )
