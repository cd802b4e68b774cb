"""Remediate exposures in a copy of the snapshot and identify accounts that lose access as a side effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    when,
)

from grantlens.functions.evaluation_order import pushdown_barrier
from grantlens.functions.labels import format_set
from grantlens.functions.revocation import revoke_from_policy, revoke_from_share_list
from grantlens.model import SHARE_KINDS, Relation
from grantlens.operators.documents import get_policy_documents, get_share_documents
from grantlens.operators.ownership import owned_resources
from grantlens.scale.joins import lookup
from grantlens.sources.schemas import ATTRIBUTES, MEMBERS, RESOURCES, SHARE_TABLES
from grantlens.sources.snapshot import Snapshot

CHANGE_COLUMNS = ("table_name", "attribute_id", "arn", "original", "corrected")


def filter_snapshot_by_arns(snapshot: Snapshot, arns: DataFrame) -> Snapshot:
    """Filter a snapshot to the given ARNs, so that only their documents are parsed."""
    uris = arns.select(col("arn").alias("uri"))
    tables = {
        name: snapshot.table(name).join(uris, "uri", "semi")
        for name in (RESOURCES, *SHARE_TABLES)
    }
    ids = tables[RESOURCES].select(col("id").alias("resource_id"))
    tables |= {
        ATTRIBUTES: snapshot.attributes.join(ids, "resource_id", "semi"),
        MEMBERS: snapshot.members,
    }
    return Snapshot(snapshot.spark, tables.__getitem__)


def get_exposures(grants: DataFrame) -> DataFrame:
    """Return each exposed `arn` with all of its grantees (`granted`) and the public or external ones (`unwanted`)."""
    outside_grantee = when(col("relation").isin(*Relation.OUTSIDE), col("account_id"))
    agg_exprs = collect_set("account_id").alias("granted"), collect_set(
        outside_grantee
    ).alias("unwanted")
    return grants.groupBy("arn").agg(*agg_exprs).filter(size("unwanted") > 0)


def changed_documents(snapshot: Snapshot, exposures: DataFrame) -> DataFrame:
    """Return the `original` and `corrected` text of each policy and share row with an unwanted grantee."""
    document = col("document")
    unwanted = col("unwanted")

    def build_changes(documents: DataFrame, corrected: Column) -> DataFrame:
        rewritten = lookup(
            documents, exposures.select("arn", "unwanted"), "arn"
        ).withColumn("corrected", pushdown_barrier(corrected))
        return (
            rewritten.filter("corrected IS NOT NULL")
            .withColumn("original", document)
            .select(*CHANGE_COLUMNS)
        )

    policies = get_policy_documents(snapshot.attributes).join(
        owned_resources(snapshot.resources), "resource_id"
    )
    shares = get_share_documents(snapshot).withColumn(
        "attribute_id", lit(None).cast("long")
    )
    return build_changes(
        policies.withColumn("table_name", lit(ATTRIBUTES)),
        revoke_from_policy(document, unwanted),
    ).union(
        build_changes(
            shares, revoke_from_share_list(document, col("service"), unwanted)
        )
    )


def apply_corrections(snapshot: Snapshot, changes: DataFrame) -> dict[str, DataFrame]:
    """Return the resource, member, attribute and share tables with `changes` applied."""

    def update_table(
        table_name: str, column: str, key_mapping: dict[str, str]
    ) -> DataFrame:
        table_changes = (
            changes.filter(col("table_name") == table_name)
            .select(*key_mapping, "corrected")
            .distinct()
            .withColumnsRenamed(key_mapping)
        )
        joined = lookup(
            snapshot.table(table_name),
            table_changes,
            list(key_mapping.values()),
            "left",
        )
        return joined.withColumn(column, coalesce("corrected", column)).drop(
            "corrected"
        )

    shares = {
        kind.table: update_table(
            kind.table, kind.column, {"arn": "uri", "original": kind.column}
        )
        for kind in SHARE_KINDS
    }
    attributes = update_table(ATTRIBUTES, "attr_value", {"attribute_id": "id"})
    return {
        RESOURCES: snapshot.resources,
        MEMBERS: snapshot.members,
        ATTRIBUTES: attributes,
        **shares,
    }


def summarize_remediation(
    exposures: DataFrame, changes: DataFrame, grants_after: DataFrame
) -> DataFrame:
    """Count changed documents per `arn` and list accounts whose access is revoked, kept or lost as a side effect."""
    change_counts = changes.groupBy("arn").agg(count("*").alias("documents_changed"))
    remaining_grantees = grants_after.groupBy("arn").agg(
        collect_set("account_id").alias("kept")
    )
    retained_accounts = coalesce("kept", array())
    joined = exposures.join(change_counts, "arn").join(
        remaining_grantees, "arn", "left"
    )
    return joined.select(
        "arn",
        "documents_changed",
        format_set(col("unwanted")).alias("revoked_accounts"),
        format_set(retained_accounts).alias("kept_accounts"),
        format_set(
            array_except("granted", concat("unwanted", retained_accounts))
        ).alias("lost_accounts"),
    )
