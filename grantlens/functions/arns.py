"""Extract accounts and regions from ARNs (`arn:aws:SERVICE:REGION:ACCOUNT:RESOURCE`) and other identifiers.

Account ids are always strings: they may have leading zeros, be empty or be `*`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from grantlens.model import ANYONE, UNKNOWN

ARN_PREFIX = "arn:"
IAM_PREFIX = "arn:aws:iam::"
BUCKET_PREFIX = "arn:aws:s3:::"
BARE_ACCOUNT_PATTERN = r"\A[0-9]+\z"
# Captures the fifth field, or the whole string if it is the wildcard or all digits.
PRINCIPAL_ACCOUNT_PATTERN = r"\A(?:(?:[^:]*:){4}|(?=(?:\*|[0-9]+)\z))([^:]*)"


def _field(arn: Column, position: int) -> Column:
    """Extract a field by 1-based position. Avoids `split_part`, which compiles a regex for every row."""
    return substring_index(
        substring_index(concat(arn, lit(":" * position)), ":", position), ":", -1
    )


def region_field(arn: Column) -> Column:
    """Return the region (fourth field), or '' if it is missing."""
    return _field(arn, 4)


def account_field(arn: Column) -> Column:
    """Return the account id (fifth field), or '' if it is missing."""
    return _field(arn, 5)


def is_bare_account(text: Column) -> Column:
    return ~text.startswith(ARN_PREFIX) & text.rlike(BARE_ACCOUNT_PATTERN)


def iam_arn(account: Column, resource: str) -> Column:
    """Build the ARN of an IAM identity in `account`. Use 'root' as `resource` for the whole account."""
    return concat(lit(IAM_PREFIX), account, lit(f":{resource}"))


def arn_account(arn: Column) -> Column:
    """Extract the account id from an ARN, passing the wildcard through unchanged."""
    return when(arn == ANYONE, arn).otherwise(account_field(arn))


def principal_account(principal: Column) -> Column:
    """Extract the account id from a policy principal: an ARN, the wildcard or a bare account id."""
    return regexp_extract(principal, PRINCIPAL_ACCOUNT_PATTERN, 1)


def identifier_account(identifier: Column) -> Column:
    """Extract the account id from a condition value. Values without the ARN prefix are returned as is."""
    return when(identifier.startswith(ARN_PREFIX), account_field(identifier)).otherwise(
        identifier
    )


def arn_owner(arn: Column) -> Column:
    """Return the owner account from a resource's ARN, or `UNKNOWN` if the ARN has none."""
    return coalesce(nullif(account_field(arn), lit("")), lit(UNKNOWN))
