"""Resolve resource owners and classify each grantee's relation to the owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from grantlens.functions.access import relation
from grantlens.functions.arns import arn_owner
from grantlens.scale.joins import flag_matches


def owned_resources(resources: DataFrame, owner: str | None = None) -> DataFrame:
    """Return each resource's `resource_id`, `arn`, `service`, `provider_type` and `owner_account`.

    If given, `owner` overrides the owner account of every resource.
    """
    default_owner = coalesce("account_id", arn_owner(col("uri")))
    return resources.select(
        col("id").alias("resource_id"),
        col("uri").alias("arn"),
        "service",
        "provider_type",
        (default_owner if owner is None else lit(owner)).alias("owner_account"),
    )


def with_share_owner(shares: DataFrame, owner: str | None = None) -> DataFrame:
    """Add `owner_account` to shares: `owner` if given, else the account in the `arn`."""
    return shares.withColumn(
        "owner_account", arn_owner(col("arn")) if owner is None else lit(owner)
    )


def get_member_accounts(members: DataFrame) -> DataFrame:
    """Return the organization's distinct `account_id`s, regardless of account status."""
    return members.select(col("id").alias("account_id")).distinct()


def with_membership(
    rows: DataFrame, members: DataFrame, account: str = "account_id"
) -> DataFrame:
    """Add an `in_org` flag that is true when the `account` column matches a member of the organization."""
    return flag_matches(rows, members.select(col("id").alias(account)), "in_org")


def with_relation(
    grants: DataFrame,
    members: DataFrame,
    grantee: str = "account_id",
    owner: str = "owner_account",
) -> DataFrame:
    """Add the `relation` between the accounts in the columns `grantee` and `owner`."""
    relation_col = relation(col(grantee), col(owner), col("in_org"))
    return (
        with_membership(grants, members, grantee)
        .withColumn("relation", relation_col)
        .drop("in_org")
    )
