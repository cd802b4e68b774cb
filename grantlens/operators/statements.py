"""Flatten policies into one row per statement, principal, condition account or grant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    inline,
    parse_json,
    posexplode_outer,
    to_json,
    transform,
)

from grantlens.functions.arns import principal_account
from grantlens.functions.json_values import Json
from grantlens.functions.normalize import normalization
from grantlens.functions.statements import (
    NARROWING_KEYS,
    clauses_with_keys,
    read_policy,
    statement_in,
)
from grantlens.operators.documents import parse_policies_into

STATEMENT_KEY = ("attribute_id", "resource_id", "statement_no")


def _explode_statements(attributes: DataFrame) -> DataFrame:
    elements = read_policy(
        col("document"), lambda policy: policy["Statement"].elements()
    )
    return (
        parse_policies_into(attributes, "elements", elements)
        .select("*", posexplode_outer("elements").alias("position", "statement"))
        .withColumn("statement_no", col("position").cast("long") + 1)
        .filter(
            statement_in("statement").json.is_object() | col("rejection").isNotNull()
        )
    )


def statements(attributes: DataFrame) -> DataFrame:
    """Return one row per policy statement, stored in the variant column `statement`.

    Non-object elements of a Statement array are skipped but still count toward `statement_no`.
    """
    valid_statements = _explode_statements(attributes).filter(col("rejection").isNull())
    return valid_statements.select(*STATEMENT_KEY, "statement")


def get_statement_headers(attributes: DataFrame) -> DataFrame:
    """Return each statement's `sid`, `effect` and `has_condition`, plus a `rejection` row per malformed policy."""
    statement = statement_in("statement")
    return _explode_statements(attributes).select(
        *STATEMENT_KEY,
        statement.sid.alias("sid"),
        statement.effect.alias("effect"),
        statement.has_condition.alias("has_condition"),
        "rejection",
    )


def get_allowed_principals(attributes: DataFrame) -> DataFrame:
    """Return one row per Allow statement and distinct `principal`, with the principal's `account_id`."""
    statement = statement_in("statement")
    return (
        statements(attributes)
        .filter(statement.allows)
        .select(
            *STATEMENT_KEY,
            explode(array_distinct(statement.principals)).alias("principal"),
        )
        .withColumn("account_id", principal_account(col("principal")))
    )


def get_account_conditions(attributes: DataFrame, *operators: str) -> DataFrame:
    """Return each statement's distinct account conditions for `operators`, as a `key` and a JSON `value`."""
    statement = statement_in("statement")
    clauses = concat(
        *(
            clauses_with_keys(statement.clauses_under(name), NARROWING_KEYS[name])
            for name in operators
        )
    )
    serialized_clauses = transform(
        clauses, lambda clause: clause.withField("value", to_json(clause["value"]))
    )
    return statements(attributes).select(
        *STATEMENT_KEY, inline(array_distinct(serialized_clauses))
    )


def explode_condition_values(clauses: DataFrame) -> DataFrame:
    """Explode each array or scalar `value` from `get_account_conditions` into one row per element."""
    return clauses.withColumn("value", explode(Json(parse_json("value")).entries()))


def condition_accounts(attributes: DataFrame) -> DataFrame:
    """Return one row per statement and `account_id` allowed by its condition."""
    allowed_account = explode(statement_in("statement").condition_accounts)
    return statements(attributes).select(
        *STATEMENT_KEY, allowed_account.alias("account_id")
    )


def get_effective_grants(attributes: DataFrame) -> DataFrame:
    """Count the `statements` that grant access, per `resource_id` and grantee `account_id`."""
    return (
        statements(attributes)
        .select(
            "resource_id",
            explode(statement_in("statement").grantees).alias("account_id"),
        )
        .groupBy("resource_id", "account_id")
        .agg(count("*").alias("statements"))
    )


def normalize_policies(attributes: DataFrame) -> DataFrame:
    """Return one row per policy with its canonical form and summary fields, or its `rejection` reason."""
    return parse_policies_into(
        attributes, "canonical", normalization("document")
    ).select(
        "attribute_id",
        "resource_id",
        col("canonical").isNotNull().alias("is_valid"),
        "canonical.*",
        "rejection",
    )
