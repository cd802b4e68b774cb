"""Build the grant inventory: which accounts can access which resources through policies or share lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from grantlens.functions.resources import fill_unknown
from grantlens.operators.ownership import (
    owned_resources,
    with_share_owner,
    with_relation,
)
from grantlens.scale.execution import union_all


def get_grants_with_owner(
    resources: DataFrame, policies: DataFrame, shares: DataFrame | None = None
) -> DataFrame:
    """Return the grants from parsed `policies` and optional `shares`, including duplicates.

    Columns: `arn`, `service`, `provider_type`, `owner_account` and the grantee's `account_id`.
    """
    sources = [policies.join(owned_resources(resources), "resource_id")]
    if shares is not None:
        sources.append(with_share_owner(shares))
    grantee = explode("grantees").alias("account_id")
    return union_all(
        df.select(
            "arn",
            fill_unknown("service"),
            fill_unknown("provider_type"),
            "owner_account",
            grantee,
        )
        for df in sources
    )


def grant_inventory(
    resources: DataFrame,
    members: DataFrame,
    policies: DataFrame,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the output of `get_grants_with_owner` and add each grantee's `relation` to the owner."""
    return with_relation(
        get_grants_with_owner(resources, policies, shares).distinct(), members
    )


def get_grants_with_relation(
    resources: DataFrame,
    members: DataFrame,
    policies: DataFrame,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Return `grant_inventory` without deduplication, saving a shuffle for callers that only count distinct values."""
    return with_relation(get_grants_with_owner(resources, policies, shares), members)
