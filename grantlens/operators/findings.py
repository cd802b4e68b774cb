"""Build findings: one row per resource that grants access, with its account lists and access class.

Grants are classified relative to `owner`, or to each resource's own account if `owner`
is None.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from grantlens.functions.access import access_class
from grantlens.functions.labels import format_list
from grantlens.model import ANYONE
from grantlens.operators.documents import ParsedDocuments
from grantlens.operators.ownership import (
    owned_resources,
    with_share_owner,
    with_membership,
)
from grantlens.sources.schemas import ATTRIBUTES
from grantlens.sources.snapshot import Snapshot

ACCOUNT_LISTS = ("inorg_accounts", "external_accounts")
FINDING_COLUMNS = (
    "arn",
    "service",
    "provider_type",
    *ACCOUNT_LISTS,
    "is_public",
    "access",
)


def get_policy_grants(policies: DataFrame) -> DataFrame:
    """Explode parsed policies into one (`resource_id`, `account_id`) row per policy and grantee."""
    return policies.select("resource_id", explode("grantees").alias("account_id"))


def build_policy_account_lists(policies: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate `is_public` and the distinct in-organization and external grantees per `resource_id`.

    The owner is not known yet, so it is not excluded from the lists. Sets are combined map-side, so
    a resource with many policies shuffles each account only once per task. The minimum and maximum
    account of each list are enough to classify the resource, so jobs that only need the access class
    never build the lists.
    """
    account = col("account_id")
    in_org = col("in_org")
    is_named = account != ANYONE
    member_account = when(is_named & in_org, account)
    external_account = when(is_named & ~in_org, account)
    return (
        with_membership(get_policy_grants(policies), members)
        .groupBy("resource_id")
        .agg(
            sort_array(collect_set(member_account)).alias("inorg_accounts"),
            sort_array(collect_set(external_account)).alias("external_accounts"),
            bool_or(~is_named).alias("is_public"),
            array(F.min(member_account), F.max(member_account)).alias("inorg_ends"),
            array(F.min(external_account), F.max(external_account)).alias(
                "external_ends"
            ),
        )
    )


def exclude_account(account_lists: DataFrame, account: Column) -> DataFrame:
    """Remove `account` from both account lists."""
    return account_lists.withColumns(
        {name: array_remove(name, account) for name in ACCOUNT_LISTS}
    )


def build_policy_findings(
    policies: DataFrame, resources: DataFrame, members: DataFrame, owner: str | None
) -> DataFrame:
    """Return one finding per resource whose policies grant access. The account lists exclude the owner."""
    account_lists = build_policy_account_lists(policies, members).join(
        owned_resources(resources, owner), "resource_id"
    )
    owner_account = col("owner_account")

    def has_non_owner(bounds_col: str) -> Column:
        return (col(bounds_col)[0] != owner_account) | (
            col(bounds_col)[1] != owner_account
        )

    access = access_class(
        col("is_public"), has_non_owner("external_ends"), has_non_owner("inorg_ends")
    )
    return (
        exclude_account(account_lists, owner_account)
        .withColumn("access", access)
        .drop("external_ends", "inorg_ends")
    )


def count_share_entries(
    shares: DataFrame, members: DataFrame, owner: str | None
) -> DataFrame:
    """Count the share list `entries` per share and grantee `account_id`.

    `in_org` is true for organization members other than the owner.
    """
    entry_counts = (
        shares.withColumn("account_id", explode("grantees"))
        .groupBy("table_name", "service", "provider_type", "arn", "account_id")
        .agg(count("*").alias("entries"))
    )
    is_non_owner_member = col("in_org") & (col("account_id") != col("owner_account"))
    return with_membership(with_share_owner(entry_counts, owner), members).withColumn(
        "in_org", is_non_owner_member
    )


def build_share_findings(
    shares: DataFrame, members: DataFrame, owner: str | None
) -> DataFrame:
    """Return one finding per shared snapshot or image.

    Unlike in policy findings, the account lists keep duplicates, and the external list includes the
    wildcard and the owner. Duplicates are shuffled as counts. The access class does not depend on
    the lists, so jobs that only need the class never build them.
    """
    in_org = col("in_org")

    def collect_accounts(condition: Column) -> Column:
        entry_counts = sort_array(
            collect_list(when(condition, struct("account_id", "entries")))
        )
        return flatten(
            transform(
                entry_counts,
                lambda item: array_repeat(item.account_id, item.entries.cast("int")),
            )
        )

    is_public = bool_or(col("account_id") == ANYONE)
    return (
        count_share_entries(shares, members, owner)
        .groupBy("table_name", "service", "provider_type", "arn", "owner_account")
        .agg(
            collect_accounts(in_org).alias("inorg_accounts"),
            collect_accounts(~in_org).alias("external_accounts"),
            is_public.alias("is_public"),
            access_class(is_public, bool_or(~in_org), bool_or(in_org)).alias("access"),
        )
    )


def build_all_findings(
    snapshot: Snapshot, documents: ParsedDocuments, owner: str | None
) -> DataFrame:
    """Union policy and share findings. `table_name` identifies the source table of each row."""
    policy_findings = build_policy_findings(
        documents.policies, snapshot.resources, snapshot.members, owner
    )
    share_findings = build_share_findings(documents.shares, snapshot.members, owner)
    return policy_findings.withColumn("table_name", lit(ATTRIBUTES)).unionByName(
        share_findings, allowMissingColumns=True
    )


def stringify_account_lists(findings: DataFrame) -> DataFrame:
    """Format both account lists as strings, for output formats that do not support arrays."""
    return findings.withColumns({name: format_list(name) for name in ACCOUNT_LISTS})


def flatten_findings(findings: DataFrame, *keys: str) -> DataFrame:
    """Select `keys` followed by the finding columns, with account lists formatted as strings."""
    return stringify_account_lists(findings).select(*keys, *FINDING_COLUMNS)
