"""Enrich findings with resource tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lower, max_by, trim, when

from grantlens.functions.access import is_exposed
from grantlens.functions.evaluation_order import pushdown_barrier
from grantlens.functions.json_values import Json, read_json
from grantlens.functions.labels import format_list
from grantlens.functions.resources import is_role
from grantlens.functions.statements import statement_in
from grantlens.operators.statements import statements
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup


def pivot_resource_tags(attributes: DataFrame, **tags: str) -> DataFrame:
    """Pivot tags into one row per tagged `resource_id`. `tags` maps output columns to tag names.

    Tag names are matched case-insensitively. Values are trimmed and lowercased, and blank values
    are ignored. For duplicate tags, the value with the highest attribute ID is kept.
    """
    name = lower("attr_name")
    return (
        attributes.filter((col("type") == "Tag") & name.isin(*tags.values()))
        .withColumn(
            "value",
            pushdown_barrier(lower(trim(read_json(col("attr_value"), Json.string)))),
        )
        .filter(col("value") != "")
        .groupBy("resource_id")
        .agg(
            *(
                max_by("value", when(name == tag, col("id"))).alias(column)
                for column, tag in tags.items()
            )
        )
    )


def filter_sensitive_findings(
    policy_findings: DataFrame, attributes: DataFrame, data_classes: Sequence[str]
) -> DataFrame:
    """Return findings for exposed resources tagged with one of `data_classes`, with their env and team tags."""
    tags = pivot_resource_tags(
        attributes, data_class="data-class", env="env", team="team"
    )
    return (
        policy_findings.filter(is_exposed(col("access")))
        .select(
            "resource_id",
            "arn",
            "owner_account",
            "access",
            format_list("external_accounts").alias("outsiders"),
        )
        .join(tags.filter(col("data_class").isin(*data_classes)), "resource_id")
    )


def find_cross_environment_trust(
    attributes: DataFrame, resources: DataFrame, protected_env: str
) -> DataFrame:
    """Return one row per `arn` in `protected_env` and role it trusts in a different environment."""
    environments = pivot_resource_tags(attributes, env="env")
    tagged = materialize(
        resources.withColumnRenamed("id", "resource_id").join(
            environments, "resource_id"
        )
    )
    is_protected = col("env") == protected_env
    roles = (
        tagged.filter(is_role() & ~is_protected)
        .select("uri", "env")
        .toDF("role_arn", "role_env")
        .distinct()
    )
    return (
        statements(attributes)
        .select(
            "resource_id",
            explode(statement_in("statement").granted_principals).alias("role_arn"),
        )
        .join(tagged.filter(is_protected), "resource_id")
        .select(col("uri").alias("arn"), "role_arn")
        .distinct()
        .transform(lookup, roles, "role_arn")
    )
