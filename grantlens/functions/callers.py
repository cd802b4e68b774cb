"""Evaluate whether a statement's principals and caller conditions match an account's requests.

Results use three-valued logic: true if all of the account's requests match, false if none do, otherwise null.
A null `account` represents any twelve-digit id that the statement does not name. A condition is a struct
of `operator`, lowercase `key` and `expected` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    left,
    length,
    lit,
    lower,
    replace,
    rpad,
    substring,
    substring_index,
    transform,
    when,
)

from grantlens.functions.arns import (
    IAM_PREFIX,
    iam_arn,
    is_bare_account,
    principal_account,
)
from grantlens.functions.conditions import Comparison, evaluate_clause
from grantlens.functions.evaluation_order import bind
from grantlens.functions.patterns import is_pattern, matches
from grantlens.model import ANYONE

# Lowercase condition keys that hold the caller's account id or ARN.
CALLER_ARN_KEY = "aws:principalarn"
CALLER_KEYS = ("aws:principalaccount", "kms:calleraccount", CALLER_ARN_KEY)

ID_DIGITS = 12

_TEXT_OPERATOR = (
    r"\A(Null|(For(AllValues|AnyValue):)?"
    r"(String(Not)?(Equals(IgnoreCase)?|Like)|Arn(Not)?(Equals|Like))(IfExists)?)\z"
)
# Sentinel id that only wildcards can match.
_PLACEHOLDER_ACCOUNT_ID = "\x01" * ID_DIGITS


def principals_match_account(principals: Column, account: Column) -> Column:
    """Return true if the principals cover the whole account, null if only specific roles or users, else false."""
    accounts = transform(principals, principal_account)
    full_match = array_contains(principals, account) | array_contains(
        principals, iam_arn(account, "root")
    )
    partial_match = array_contains(accounts, account).eqNullSafe(True)
    return when(array_contains(accounts, ANYONE) | full_match, True).when(
        ~partial_match, False
    )


def evaluate_caller_condition(condition: Column, account: Column) -> Column:
    """Evaluate a condition on one of `CALLER_KEYS`, which are present in every request."""

    def matches_caller(caller: Column, expected: Column) -> Column:
        is_arn_key = condition["key"] == CALLER_ARN_KEY
        return when(
            is_arn_key,
            _matches_caller_arn(
                condition, caller, _normalize_case(condition, expected)
            ),
        ).otherwise(_matches_account_id(condition, caller, expected))

    return _evaluate_condition(condition, array(account), matches_caller)


def evaluate_organization_condition(
    condition: Column, organization: str | None, is_member: bool
) -> Column:
    """Evaluate a condition on the caller's organization. A non-member may belong to another one or to none."""
    org_id = _normalize_case(condition, lit(organization).cast("string"))

    def matches_own_org(own_org: Column, expected: Column) -> Column:
        return when(
            _supports_wildcards(condition), matches(own_org, expected)
        ).otherwise(own_org == _normalize_case(condition, expected))

    def matches_other_org(own_org: Column, expected: Column) -> Column:
        return when(
            _supports_wildcards(condition) & expected.rlike(r"\A\*+\z"), True
        ).when(own_org == _normalize_case(condition, expected), False)

    if is_member and organization is not None:
        return _evaluate_condition(condition, array(org_id), matches_own_org)
    no_org_result = _evaluate_condition(
        condition, array().cast("array<string>"), matches_other_org
    )
    return when(
        no_org_result
        == _evaluate_condition(condition, array(org_id), matches_other_org),
        no_org_result,
    )


def _evaluate_condition(
    condition: Column, actual: Column, comparator: Comparison
) -> Column:
    operator = condition["operator"]
    return when(
        operator.rlike(_TEXT_OPERATOR),
        evaluate_clause(operator, actual, condition["expected"], comparator),
    )


def _supports_wildcards(condition: Column) -> Column:
    return condition["operator"].contains("Like") | condition["operator"].contains(
        "Arn"
    )


def _normalize_case(condition: Column, value: Column) -> Column:
    return when(condition["operator"].contains("IgnoreCase"), lower(value)).otherwise(
        value
    )


def _matches_account_id(condition: Column, account: Column, expected: Column) -> Column:
    min_length = length(replace(expected, lit("*")))
    has_valid_length = (min_length == ID_DIGITS) | (
        expected.contains("*") & (min_length < ID_DIGITS)
    )
    may_match_unnamed = (
        account.isNull() & expected.rlike(r"\A[0-9*?]+\z") & has_valid_length
    )
    return (
        when(
            ~_supports_wildcards(condition) | ~is_pattern(expected),
            expected.eqNullSafe(account),
        )
        .when(matches(coalesce(account, lit(_PLACEHOLDER_ACCOUNT_ID)), expected), True)
        .when(~may_match_unnamed, False)
    )


def _matches_caller_arn(condition: Column, account: Column, expected: Column) -> Column:
    """Match the caller's ARN. Only its prefix is known, so only the part of `expected` before a * can rule it out."""
    allows_wildcards = _supports_wildcards(condition)
    expected_prefix = when(
        allows_wildcards, substring_index(expected, "*", 1)
    ).otherwise(expected)
    id_pattern = substring(expected_prefix, len(IAM_PREFIX) + 1, ID_DIGITS)
    candidate_id = rpad(replace(id_pattern, lit("?"), lit("0")), ID_DIGITS, "0")
    unnamed_id = when(
        is_bare_account(candidate_id) & (candidate_id != principal_account(expected)),
        candidate_id,
    )

    def matches_prefix(arn_prefix: Column) -> Column:
        actual_part = when(expected_prefix == expected, arn_prefix).otherwise(
            left(arn_prefix, length(expected_prefix))
        )
        expected_part = left(expected_prefix, length(arn_prefix))
        return (
            when(allows_wildcards, matches(actual_part, expected_part))
            .otherwise(actual_part == expected_part)
            .eqNullSafe(True)
        )

    always_matches = (
        allows_wildcards
        & expected.endswith("*")
        & matches(
            iam_arn(coalesce(account, lit(_PLACEHOLDER_ACCOUNT_ID)), ""), expected
        )
    )
    return when(always_matches, True).when(
        ~bind(iam_arn(coalesce(account, unnamed_id), ""), matches_prefix), False
    )
