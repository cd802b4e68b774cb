"""Detect the exposure changes that an import introduces in the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_set,
    explode_outer,
    lit,
    sort_array,
    struct,
    when,
)

from grantlens.functions.access import access_from_severity, grant_severity
from grantlens.functions.labels import format_set
from grantlens.functions.resources import has_share_list
from grantlens.model import Access
from grantlens.operators.crawl import get_latest_records, valid_grants
from grantlens.operators.documents import ParsedDocuments
from grantlens.operators.ownership import owned_resources, with_relation
from grantlens.scale.execution import sort_prefix, union_all
from grantlens.sources.snapshot import Snapshot


def exposure_drift(
    snapshot: Snapshot, documents: ParsedDocuments, feed: DataFrame, owner: str
) -> DataFrame:
    """Return the ARNs whose access class or external accounts change when `feed` is imported into `snapshot`.

    After an import, a crawled ARN has exactly the grants of its latest valid record, and other ARNs are
    unchanged. The before and after states can therefore be compared in one aggregation, without a table merge.
    """

    def explode_grants(df: DataFrame, is_share: Column, is_new: bool) -> DataFrame:
        grantee = explode_outer("grantees").alias("account_id")
        return df.select(
            "arn", is_share.alias("is_share"), lit(is_new).alias("is_new"), grantee
        )

    policies = documents.policies.join(
        owned_resources(snapshot.resources), "resource_id"
    )
    updates = get_latest_records(valid_grants(feed), "uri").withColumnsRenamed(
        {"uri": "arn", "grants": "grantees"}
    )
    grants = union_all(
        [
            explode_grants(policies, lit(False), is_new=False),
            explode_grants(documents.shares, lit(True), is_new=False),
            explode_grants(updates, has_share_list(), is_new=True),
        ]
    )
    rank, is_new = col("rank"), col("is_new")
    external_rank = Access.BY_SEVERITY.index(Access.EXTERNAL)
    no_access_rank = Access.BY_SEVERITY.index(Access.NONE)

    def aggregate_state(condition: Column) -> Column:
        return struct(
            F.min(when(condition, rank).otherwise(no_access_rank)).alias("rank"),
            sort_array(
                collect_set(
                    when(condition & (rank == external_rank), col("account_id"))
                )
            ).alias("external"),
        )

    before, after = col("before"), col("after")
    change_type = (
        when(before.rank == no_access_rank, "new")
        .when(after.rank == no_access_rank, "resolved")
        .when(after.rank < before.rank, "escalated")
        .when(after.rank > before.rank, "reduced")
        .otherwise("regranted")
    )
    return (
        with_relation(grants.withColumn("owner_account", lit(owner)), snapshot.members)
        .withColumn("rank", grant_severity(col("relation"), col("is_share")))
        .groupBy(sort_prefix("arn"), "arn")
        .agg(
            aggregate_state(~is_new).alias("before"),
            aggregate_state(is_new).alias("after"),
            bool_or(is_new).alias("crawled"),
        )
        .filter(col("crawled") & (before != after))
        .select(
            "arn",
            change_type.alias("change_type"),
            access_from_severity(before.rank).alias("access_before"),
            access_from_severity(after.rank).alias("access_after"),
            format_set(array_except(after.external, before.external)).alias(
                "added_accounts"
            ),
            format_set(array_except(before.external, after.external)).alias(
                "removed_accounts"
            ),
        )
    )
