"""Statement-level policy analysis: evidence for findings, and checks that the account-level audit omits.

All statement-level columns are computed before the join with resources, so that the statement
JSON is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    flatten,
    lit,
    lower,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
)

from grantlens.functions.arns import BUCKET_PREFIX, iam_arn
from grantlens.functions.conditions import is_negated, requires_value
from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import Json
from grantlens.functions.labels import format_set
from grantlens.functions.patterns import is_pattern
from grantlens.functions.resources import is_role, fill_unknown
from grantlens.functions.statements import (
    EXTERNAL_ID_KEY,
    ORGANIZATION_KEY,
    SOURCE_ACCOUNT_KEYS,
    SOURCE_ARN_KEY,
    SOURCE_KEYS,
    clause_entries,
    clauses_with_keys,
    statement_in,
)
from grantlens.model import ANYONE, Relation
from grantlens.operators.ownership import owned_resources, with_relation
from grantlens.operators.statements import (
    STATEMENT_KEY,
    get_allowed_principals,
    statements,
)
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup

NO_ACTION = "(none)"


def _get_outside_grants(
    attributes: DataFrame,
    resources: DataFrame,
    members: DataFrame,
    **extra_cols: Column,
) -> DataFrame:
    """Return one row per statement and public or external grantee (`account_id`), with `extra_cols` added."""
    grants = (
        statements(attributes)
        .withColumns(extra_cols)
        .select(
            *STATEMENT_KEY,
            *extra_cols,
            explode(statement_in("statement").grantees).alias("account_id"),
        )
    )
    return _filter_outside_grants(grants, resources, members)


def _filter_outside_grants(
    grants: DataFrame, resources: DataFrame, members: DataFrame
) -> DataFrame:
    classified = with_relation(
        grants.join(owned_resources(resources), "resource_id"), members
    )
    return classified.filter(col("relation").isin(*Relation.OUTSIDE))


def get_finding_evidence(
    attributes: DataFrame, resources: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the statements that grant public or external access, `via` either a principal or a condition."""
    statement = statement_in("statement")
    extra_cols = {
        "sid": statement.sid,
        "actions": format_set(statement.actions),
        "named": statement.principal_accounts,
    }
    via = when(array_contains("named", col("account_id")), "principal").otherwise(
        "condition"
    )
    grants = (
        statements(attributes)
        .withColumns(extra_cols)
        .withColumn("account_id", explode(statement.grantees))
        .select(*STATEMENT_KEY, "sid", "account_id", via.alias("via"), "actions")
    )
    evidence = _filter_outside_grants(grants, resources, members)
    return evidence.select(
        *STATEMENT_KEY, "arn", "sid", "account_id", "relation", "via", "actions"
    )


def count_exposed_actions(
    attributes: DataFrame, resources: DataFrame, members: DataFrame
) -> DataFrame:
    """Count exposed resources and their public or external grantees per service, action and relation."""
    actions = array_distinct(
        transform(statement_in("statement").actions, lambda action: lower(action))
    )
    return (
        _get_outside_grants(attributes, resources, members, actions=actions)
        .withColumn("action_name", explode_outer("actions"))
        .fillna({"action_name": NO_ACTION})
        .groupBy(fill_unknown("service"), "action_name", "relation")
        .agg(
            col("action_name").rlike(r"[*?]").alias("is_pattern"),
            count_distinct("resource_id").alias("resources"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def find_roles_without_external_id(
    attributes: DataFrame, resources: DataFrame, members: DataFrame
) -> DataFrame:
    """Find roles and their public or external grantees where at least one statement requires no external id."""
    external_ids = clause_entries(
        statement_in("statement").clauses_under("StringEquals"), [EXTERNAL_ID_KEY]
    )
    return (
        _get_outside_grants(
            attributes,
            resources.filter(is_role()),
            members,
            guarded=size(external_ids) > 0,
        )
        .groupBy("resource_id", "arn", "account_id")
        .agg(
            count_if(~col("guarded")).alias("unguarded_statements"),
            count_if("guarded").alias("guarded_statements"),
        )
        .filter(col("unguarded_statements") > 0)
    )


def find_unevaluated_conditions(
    attributes: DataFrame, resources: DataFrame, org_id: str | None
) -> DataFrame:
    """Summarize the conditions, if any, on the statements that make each resource public."""
    statement = statement_in("statement")
    allowed_org_ids = array_distinct(
        clause_entries(statement.clauses_under("StringEquals"), [ORGANIZATION_KEY])
    )
    is_org_limited = allowed_org_ids == array(lit(org_id).cast("string"))
    conditions = (
        statements(attributes)
        .filter(array_contains(statement.grantees, ANYONE))
        .select(
            "resource_id",
            statement.condition_keys.alias("keys"),
            is_org_limited.alias("only_ours"),
        )
        .groupBy("resource_id")
        .agg(
            count_if(size("keys") == 0).alias("open_statements"),
            count_if(size("keys") > 0).alias("conditional_statements"),
            format_set(flatten(collect_set("keys"))).alias("condition_keys"),
            bool_and("only_ours").alias("org_limited"),
        )
    )
    return (
        owned_resources(resources)
        .select("resource_id", "arn")
        .join(conditions, "resource_id")
    )


def find_denied_grants(attributes: DataFrame) -> DataFrame:
    """Find grants overridden by an unconditional Deny of all actions, with the number of such `denials`.

    Grants and denials are aggregated per resource and account rather than joined pairwise. A Deny with
    a wildcard principal is counted under a null account and then added to each of the resource's grants.
    """
    statement = statement_in("statement")
    is_deny_all = (
        statement.denies & ~statement.has_condition & statement.covers_every_action
    )
    root_accounts = transform(
        statement.principals,
        lambda principal: regexp_replace(
            principal, r"(?s)\Aarn:aws:iam::(.*):root\z", "$1"
        ),
    )
    affected_accounts = (
        when(~is_deny_all, statement.grantees)
        .when(array_contains(statement.principals, ANYONE), array(lit(None)))
        .otherwise(array_union(statement.principals, root_accounts))
    )
    counts = materialize(
        statements(attributes)
        .withColumn("allows", statement.allows)
        .select("resource_id", "allows", explode(affected_accounts).alias("account_id"))
        .groupBy("resource_id", "account_id")
        .agg(
            bool_or("allows").alias("granted"),
            count_if(~col("allows")).alias("denials"),
        )
    )
    wildcard_denials = counts.filter(col("account_id").isNull()).select(
        "resource_id", col("denials").alias("general")
    )
    return (
        lookup(counts.filter("granted"), wildcard_denials, "resource_id", "left")
        .select(
            "resource_id",
            "account_id",
            (col("denials") + coalesce("general", lit(0))).alias("denials"),
        )
        .filter(col("denials") > 0)
    )


def _is_specific(clause: Column) -> Column:
    """Check whether a condition clause has at least one value and none of its values is the wildcard."""
    entries = Json(clause["value"]).entries()
    return bind(
        entries, lambda values: (size(values) > 0) & ~array_contains(values, ANYONE)
    )


def find_unscoped_service_principals(
    attributes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Find service principals that are allowed without a condition restricting the source account or resource."""
    statement = statement_in("statement")
    is_scoped = exists(clauses_with_keys(statement.clauses, SOURCE_KEYS), _is_specific)
    services = array_distinct(statement.json["Principal"]["Service"].entries())
    unscoped = (
        statements(attributes)
        .filter(statement.allows & ~is_scoped)
        .select("resource_id", explode(services).alias("service_principal"))
        .groupBy("resource_id", "service_principal")
        .agg(count("*").alias("statements"))
    )
    return (
        owned_resources(resources)
        .select("resource_id", "arn", "service")
        .join(unscoped, "resource_id")
    )


def _requires_exact_match(test: Column) -> Column:
    """Check whether a condition test requires the request to match one of a list of literal values."""
    return (
        requires_value(test["operator"])
        & (size(test["expected"]) > 0)
        & ~exists(test["expected"], is_pattern)
    )


def audit_federated_trust(attributes: DataFrame, resources: DataFrame) -> DataFrame:
    """Check that every statement restricts the audience and subject, per resource and trusted identity provider.

    Only exact matches on that provider's own keys count. Wildcard subjects are listed in `subject_patterns`.
    """
    statement = statement_in("statement")
    provider = col("identity_provider")
    host = lower(substring_index(provider, ":oidc-provider/", -1))
    issuer = when(provider.contains(":saml-provider/"), "saml").otherwise(host)

    def get_claim_tests(claim: str) -> Column:
        key = concat(issuer, lit(claim))
        return F.filter(
            "tests",
            lambda test: (test["key"] == key) & requires_value(test["operator"]),
        )

    providers = array_distinct(statement.json["Principal"]["Federated"].entries())
    patterns = F.filter(flatten(get_claim_tests(":sub")["expected"]), is_pattern)
    trusted_providers = (
        statements(attributes)
        .filter(statement.allows)
        .withColumn("identity_provider", explode(providers))
        .withColumn("tests", statement.tests)
        .groupBy("resource_id", "identity_provider")
        .agg(
            count("*").alias("statements"),
            bool_and(exists(get_claim_tests(":aud"), _requires_exact_match)).alias(
                "checks_audience"
            ),
            bool_and(exists(get_claim_tests(":sub"), _requires_exact_match)).alias(
                "checks_subject"
            ),
            format_set(flatten(collect_set(patterns))).alias("subject_patterns"),
        )
    )
    return (
        owned_resources(resources)
        .select("resource_id", "arn")
        .join(trusted_providers, "resource_id")
    )


def find_dangling_role_principals(
    attributes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Find trusted roles that are missing from the inventory even though their account was imported."""
    trusted_roles = (
        get_allowed_principals(attributes)
        .filter(col("principal").startswith(iam_arn(col("account_id"), "role/")))
        .groupBy("resource_id", "principal", "account_id")
        .agg(count("*").alias("statements"))
    )
    missing = lookup(
        trusted_roles,
        resources.select(col("uri").alias("principal")).distinct(),
        "principal",
        "anti",
    )
    dangling = lookup(
        missing, resources.select("account_id").distinct(), "account_id", "semi"
    )
    return (
        owned_resources(resources)
        .select("resource_id", "arn")
        .join(dangling, "resource_id")
    )


def find_unclaimed_source_buckets(
    attributes: DataFrame, resources: DataFrame
) -> DataFrame:
    """Find source buckets that a statement trusts by name alone and that are missing from the inventory.

    Bucket ARNs contain no account id. Unless the source account is also restricted, the statement grants
    access to whoever owns that name or creates it next. Wildcard names (`is_pattern`) are the easiest to claim.
    """
    statement = statement_in("statement")
    positive_clauses = F.filter(
        statement.clauses, lambda clause: ~is_negated(clause["operator"])
    )
    restricts_account = exists(
        statement.tests,
        lambda test: test["key"].isin(*SOURCE_ACCOUNT_KEYS)
        & _requires_exact_match(test),
    )
    source_arns = transform(
        clause_entries(positive_clauses, [SOURCE_ARN_KEY]),
        lambda arn: substring_index(arn, "/", 1),
    )
    bucket = col("bucket")
    trusted_buckets = (
        statements(attributes)
        .filter(statement.allows & ~restricts_account)
        .select("resource_id", explode(array_distinct(source_arns)).alias("bucket"))
        .filter(bucket.startswith(BUCKET_PREFIX))
        .groupBy("resource_id", "bucket", is_pattern(bucket).alias("is_pattern"))
        .agg(count("*").alias("statements"))
    )
    unclaimed = lookup(
        trusted_buckets,
        resources.select(col("uri").alias("bucket")).distinct(),
        "bucket",
        "anti",
    )
    return (
        owned_resources(resources)
        .select("resource_id", "arn")
        .join(unclaimed, "resource_id")
    )


def count_statement_templates(attributes: DataFrame, resources: DataFrame) -> DataFrame:
    """Count statements per service and template, i.e. their structure without specific accounts or values."""
    statement = statement_in("statement")
    template_cols = {
        "effect": coalesce(statement.effect, lit("")),
        "principal_kinds": format_set(statement.principal_kinds),
        "actions": format_set(
            transform(statement.actions, lambda action: lower(action))
        ),
        "condition_keys": format_set(statement.condition_keys),
    }
    templates = materialize(
        statements(attributes)
        .withColumns(template_cols)
        .select("resource_id", *template_cols)
        .join(owned_resources(resources), "resource_id")
        .groupBy(fill_unknown("service"), *template_cols)
        .agg(
            count("*").alias("statements"),
            count_distinct("resource_id").alias("resources"),
        )
    )
    totals = templates.groupBy("service").agg(F.sum("statements").alias("total"))
    proportions = lookup(templates, totals, "service").withColumn(
        "service_share", col("statements") / col("total")
    )
    return proportions.drop("total")
