"""Classify grants by the grantee's relationship to the owner, and rank findings by severity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, count, count_if, lit, when

from grantlens.model import ANYONE, Access, Relation

CLASS_COUNTS = {
    "public_count": Access.PUBLIC,
    "external_count": Access.EXTERNAL,
    "inorg_count": Access.IN_ORG,
    "private_count": Access.PRIVATE,
}


def relation(grantee: Column, owner: Column, is_member: Column) -> Column:
    """Classify `grantee` relative to `owner` as public, owner, in-organization or external."""
    return (
        when(grantee == ANYONE, Relation.PUBLIC)
        .when(grantee == owner, Relation.OWNER)
        .when(is_member, Relation.IN_ORG)
        .when(grantee.isNotNull(), Relation.EXTERNAL)
    )


def grant_severity(grant_relation: Column, is_share: Column) -> Column:
    """Return the severity rank of a single grant. A null relation means there is no grant.

    An owner does not need a share to use its own snapshot, so a share that names the owner is
    reported as external, whereas a policy that names the owner is private.
    """
    rank = Access.BY_SEVERITY.index
    owner_rank = when(is_share, rank(Access.EXTERNAL)).otherwise(rank(Access.PRIVATE))
    return (
        when(grant_relation == Relation.PUBLIC, rank(Access.PUBLIC))
        .when(grant_relation == Relation.EXTERNAL, rank(Access.EXTERNAL))
        .when(grant_relation == Relation.IN_ORG, rank(Access.IN_ORG))
        .when(grant_relation == Relation.OWNER, owner_rank)
        .otherwise(rank(Access.NONE))
    )


def access_class(is_public: Column, has_external: Column, has_in_org: Column) -> Column:
    """Derive the access class of a resource with at least one grant from its grantee types."""
    return (
        when(is_public, Access.PUBLIC)
        .when(has_external, Access.EXTERNAL)
        .when(has_in_org, Access.IN_ORG)
        .otherwise(Access.PRIVATE)
    )


def severity(access: Column) -> Column:
    """Return the severity rank of an access class, where 0 is the most severe."""
    return array_position(lit(list(Access.BY_SEVERITY)), access).cast("int") - 1


def access_from_severity(rank: Column) -> Column:
    """Return the access class for a severity rank."""
    return lit(list(Access.BY_SEVERITY))[rank]


def is_exposed(access: Column) -> Column:
    """Check whether the access class allows access from outside the organization."""
    return access.isin(*Access.EXPOSED)


def class_counts() -> list[Column]:
    """Return aggregate expressions that count findings in total and per `access` class."""
    counts = [
        count_if(col("access") == access).alias(name)
        for name, access in CLASS_COUNTS.items()
    ]
    return [count("*").alias("findings"), *counts]
