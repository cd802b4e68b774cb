"""Rewrite policies and share lists to revoke access for specific accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_overlap,
    exists,
    flatten,
    size,
    to_variant_object,
    transform,
    when,
)

from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import Json
from grantlens.functions.share_lists import element_grantee, list_elements
from grantlens.functions.statements import Statement, map_statements, read_policy


def revoke_from_policy(text: Column, revoked_accounts: Column) -> Column:
    """Remove principals that grant access to `revoked_accounts`. Return null if none do or the policy is malformed.

    Statements left without any principal are also dropped.
    """

    def rewrite_statement(element: Column) -> Column:
        statement = Statement(Json(element))
        principal = Json(element)["Principal"]

        def should_keep(entry: Column) -> Column:
            name = Json(entry).scalar()
            return name.isNull() | ~arrays_overlap(
                statement.grants_of(name), revoked_accounts
            )

        def update_or_drop_statement(new_principal: Column) -> Column:
            has_principals = exists(
                Json(new_principal).members(),
                lambda member: size(Json(member["value"]).entries()) > 0,
            )
            return when(
                has_principals, Json(element).with_member("Principal", new_principal)
            )

        aws_principals = F.filter(principal["AWS"].elements(), should_keep)
        new_principal = principal.with_member(
            "AWS", when(size(aws_principals) > 0, to_variant_object(aws_principals))
        )
        is_affected = arrays_overlap(statement.grants, revoked_accounts)
        return when(
            is_affected, bind(new_principal, update_or_drop_statement)
        ).otherwise(element)

    def rewrite_policy(policy: Json) -> Column:
        grants = flatten(map_statements(policy, lambda statement: statement.grants))
        statements = to_variant_object(
            array_compact(transform(policy["Statement"].elements(), rewrite_statement))
        )
        return when(
            arrays_overlap(grants, revoked_accounts),
            policy.with_member("Statement", statements),
        )

    return read_policy(text, rewrite_policy).cast("string")


def revoke_from_share_list(
    text: Column, service: Column, revoked_accounts: Column
) -> Column:
    """Remove share list elements for `revoked_accounts`. Return null if none match or the list is malformed."""

    def is_revoked(element: Column) -> Column:
        return array_contains(
            revoked_accounts, element_grantee(Json(element), service)
        ).eqNullSafe(True)

    def rewrite_share_list(elements: Column) -> Column:
        return when(
            exists(elements, is_revoked),
            to_variant_object(F.filter(elements, lambda element: ~is_revoked(element))),
        )

    return bind(list_elements(text), rewrite_share_list).cast("string")
