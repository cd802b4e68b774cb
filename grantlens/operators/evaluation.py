"""Fully evaluate resource policies, including Deny, the Not elements, wildcard patterns and all conditions.

For each resource, account and action, determine whether the resource's policies allow any principal of
that account to perform the action. A statement's applicability is true, false, or null when it depends
on unknown request context. Unknown results propagate through SQL's three-valued logic.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from grantlens.functions.access import relation
from grantlens.functions.arns import identifier_account, principal_account
from grantlens.functions.callers import (
    CALLER_KEYS,
    evaluate_caller_condition,
    evaluate_organization_condition,
    principals_match_account,
)
from grantlens.functions.conditions import evaluate_clause
from grantlens.functions.evaluation_order import pushdown_barrier
from grantlens.functions.patterns import covers, is_pattern, matches
from grantlens.functions.statements import (
    ORGANIZATION_KEY,
    account_principals,
    statement_in,
)
from grantlens.model import ANYONE
from grantlens.operators.ownership import owned_resources, with_membership
from grantlens.operators.statements import statements
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup

# Maps condition keys to their request values. An empty list means the key is absent from the request.
RequestContext = Mapping[str, Sequence[str]]

# Placeholder for member accounts not named in a resource's policies, like the wildcard for external accounts.
ANY_MEMBER = "(members)"
PLACEHOLDER_ACCOUNTS = (ANYONE, ANY_MEMBER)
CALLER_COLUMNS = (
    "resource_id",
    "arn",
    "target",
    "owner_account",
    "account_id",
    "in_org",
)
ACTION_ELEMENT_COLUMNS = ("resource_id", "allows", "actions", "not_action")
# Request targets: the resource itself or, for these services, the objects, indexes or routes under its ARN.
ITSELF, CONTENTS = "resource", "contents"
SERVICES_WITH_SUBRESOURCES = ("apigateway", "es", "s3")
STATEMENT_COUNT_COLUMNS = (
    "sure_allows",
    "possible_allows",
    "sure_denials",
    "possible_denials",
)
# Sentinel join keys that cannot collide with a literal action name.
EVERY_ACTION = "*action"
EVERY_PATTERN = "*pattern"


def evaluate_policies(
    attributes: DataFrame,
    resources: DataFrame,
    members: DataFrame,
    organization: str | None,
    context: RequestContext,
) -> DataFrame:
    """Return a `decision` per resource, `target`, account and action named in the resource's policies.

    The decision is 'not_allowed' if no Allow can apply, 'denied' if a Deny definitely applies, 'allowed' if
    an Allow definitely applies and no Deny can, and 'conditional' otherwise. An account without a row inherits
    the decision of its placeholder, '(members)' or '*'. A placeholder without a row is not allowed.

    Accounts are never joined to statements that do not name them. Those statements are counted once for
    the two placeholders, and each named account counts only its delta from that baseline. As a result, an
    account ID pattern is resolved for accounts named in the same statement and is conditional for others.
    """
    # Evaluation costs far more than the join, so rebalance to avoid skew from resources with many statements.
    resource_statements = (
        _extract_statement_elements(attributes)
        .join(owned_resources(resources), "resource_id")
        .hint("rebalance")
    )
    targets = array(
        lit(ITSELF), when(col("service").isin(*SERVICES_WITH_SUBRESOURCES), CONTENTS)
    )
    resource_statements = resource_statements.withColumn(
        "target", explode(array_compact(targets))
    )
    rules = materialize(
        _build_rules(
            _expand_by_caller(resource_statements, organization, context), members
        )
    )
    statement_counts = materialize(
        _count_applicable_statements(
            lookup(rules, _match_actions(rules), ACTION_ELEMENT_COLUMNS)
        )
    )

    join_keys = ("resource_id", "target", "action", "in_org")
    baselines = statement_counts.filter(_is_placeholder_account()).select(
        *join_keys, struct(*STATEMENT_COUNT_COLUMNS).alias("baseline")
    )
    inherited_counts = {
        name: coalesce(when(~_is_placeholder_account(), col("baseline")[name]), lit(0))
        for name in STATEMENT_COUNT_COLUMNS
    }
    any_allow = col("sure_allows") + col("possible_allows") > 0
    decision = (
        when(~any_allow, "not_allowed")
        .when(col("sure_denials") > 0, "denied")
        .when((col("sure_allows") > 0) & (col("possible_denials") == 0), "allowed")
        .otherwise("conditional")
    )
    caller_relation = relation(col("account_id"), col("owner_account"), col("in_org"))
    return (
        lookup(statement_counts, baselines, join_keys, "left")
        .withColumns(
            {
                name: col(name) + inherited_counts[name]
                for name in STATEMENT_COUNT_COLUMNS
            }
        )
        .filter(
            any_allow
            | (
                inherited_counts["sure_allows"] + inherited_counts["possible_allows"]
                > 0
            )
        )
        .withColumns({"relation": caller_relation, "decision": decision})
        .select(
            "resource_id",
            "arn",
            "target",
            "account_id",
            "relation",
            "action",
            "decision",
            *STATEMENT_COUNT_COLUMNS,
        )
    )


def _is_placeholder_account() -> Column:
    return col("account_id").isin(*PLACEHOLDER_ACCOUNTS)


def _extract_statement_elements(attributes: DataFrame) -> DataFrame:
    """Extract the elements of Allow and Deny statements as arrays. A `not_` flag marks an exclusion list."""
    statement = statement_in("statement")
    get_element = statement.plain_or_negated
    elements = struct(
        statement.allows.alias("allows"),
        account_principals(get_element("Principal")).alias("principals"),
        sort_array(
            transform(get_element("Action").entries(), lambda action: lower(action))
        ).alias("actions"),
        when(get_element("Resource").exists(), get_element("Resource").entries())
        .otherwise(lit(["*"]))
        .alias("targets"),
        statement.tests.alias("tests"),
        *(
            statement.negates(name).alias(f"not_{name.lower()}")
            for name in ("Principal", "Action", "Resource")
        ),
    )
    effective_statements = statements(attributes).filter(
        statement.allows | statement.denies
    )
    return effective_statements.select(
        "resource_id", pushdown_barrier(elements).alias("parts")
    ).select("resource_id", "parts.*")


def _expand_by_caller(
    resource_statements: DataFrame, organization: str | None, context: RequestContext
) -> DataFrame:
    """Explode each statement into one row per named caller and placeholder account.

    `applies` indicates whether the statement matches that caller, and `unnamed` whether it matches
    callers that it does not name.
    """
    conditions = col("tests")
    caller_conditions = F.filter(
        conditions, lambda condition: condition.key.isin(*CALLER_KEYS)
    )
    referenced_accounts = concat(
        transform("principals", principal_account),
        transform(flatten(caller_conditions["expected"]), identifier_account),
    )
    named_accounts = F.filter(
        referenced_accounts, lambda account: (account != "") & ~is_pattern(account)
    )
    caller_independent_checks = struct(
        (_matches_resource() & _context_conditions_hold(conditions, context)).alias(
            "relevant"
        ),
        _organization_conditions_hold(conditions, organization, is_member=True).alias(
            "for_members"
        ),
        _organization_conditions_hold(conditions, organization, is_member=False).alias(
            "for_outsiders"
        ),
        _matches_account(lit(None).cast("string"), caller_conditions).alias("unnamed"),
    )
    applies = when(_is_placeholder_account(), col("general.unnamed")).otherwise(
        _matches_account(col("account_id"), caller_conditions)
    )
    return (
        resource_statements.withColumn(
            "general", pushdown_barrier(caller_independent_checks)
        )
        .withColumn(
            "account_id",
            explode(array_union(named_accounts, lit(list(PLACEHOLDER_ACCOUNTS)))),
        )
        .withColumn("applies", pushdown_barrier(applies))
        .select("*", "general.*")
        .filter(~(col("applies") | col("unnamed")).eqNullSafe(False))
    )


def _build_rules(caller_statements: DataFrame, members: DataFrame) -> DataFrame:
    """Combine the remaining checks into `applies` and `unnamed`, then count equivalent `statements`."""
    in_org = col("in_org") | (col("account_id") == ANY_MEMBER)
    org_conditions_hold = when(in_org, col("for_members")).otherwise(
        col("for_outsiders")
    )
    return (
        with_membership(caller_statements, members)
        .withColumns(
            {"in_org": in_org, "otherwise": col("relevant") & org_conditions_hold}
        )
        .withColumns(
            {name: col(name) & col("otherwise") for name in ("applies", "unnamed")}
        )
        .groupBy(
            *CALLER_COLUMNS, "allows", "actions", "not_action", "applies", "unnamed"
        )
        .agg(F.count("*").alias("statements"))
    )


def _matches_account(account: Column, caller_conditions: Column) -> Column:
    """Return whether the statement's principals and caller conditions match `account`.

    Naming a single role or user is enough to allow its account, but not to deny it.
    """
    is_listed = principals_match_account(col("principals"), account)
    matches_principal = coalesce(
        is_listed != col("not_principal"), when(col("allows"), True)
    )
    return matches_principal & forall(
        caller_conditions,
        lambda condition: evaluate_caller_condition(condition, account),
    )


def _organization_conditions_hold(
    conditions: Column, organization: str | None, is_member: bool
) -> Column:
    org_conditions = F.filter(
        conditions, lambda condition: condition.key == ORGANIZATION_KEY
    )
    return forall(
        org_conditions,
        lambda condition: evaluate_organization_condition(
            condition, organization, is_member
        ),
    )


def _context_conditions_hold(conditions: Column, context: RequestContext) -> Column:
    """Return whether the caller-independent conditions hold."""
    context_conditions = F.filter(
        conditions,
        lambda condition: ~condition.key.isin(*CALLER_KEYS, ORGANIZATION_KEY),
    )
    if not context:
        return when(size(context_conditions) == 0, True)
    normalized_context = {
        key.lower(): [values] if isinstance(values, str) else values
        for key, values in context.items()
    }
    request = from_json(
        lit(json.dumps(normalized_context)), "map<string,array<string>>"
    )
    return forall(
        context_conditions,
        lambda condition: evaluate_clause(
            condition.operator, request[condition.key], condition.expected
        ),
    )


def _matches_resource() -> Column:
    """Return whether the statement's resources match `target`. A partial match suffices for Allow, but not Deny."""
    matches_arn = exists("targets", lambda pattern: matches(col("arn"), pattern))
    covers_subresources = exists(
        "targets", lambda pattern: covers(pattern, concat("arn", lit("/*")))
    )
    is_listed = when(col("target") == ITSELF, matches_arn).otherwise(
        covers_subresources
    )
    return coalesce(is_listed != col("not_resource"), when(col("allows"), True))


def _match_actions(rules: DataFrame) -> DataFrame:
    """Join each distinct action list to every `action` named on the same resource that it may apply to.

    A list of literal names joins only to those names and the resource's patterns. Only lists with
    a pattern or a NotAction join to all of the resource's actions.
    """
    action_lists = rules.select(*ACTION_ELEMENT_COLUMNS).distinct()
    named_actions = when(col("not_action"), array_append("actions", "*")).otherwise(
        col("actions")
    )
    resource_actions = action_lists.select(
        "resource_id", explode(named_actions).alias("action")
    ).distinct()
    is_listed = exists("actions", lambda pattern: covers(pattern, col("action")))
    # Allowing a subset of a pattern does not allow the whole pattern; the subset gets its own row.
    matches_action = (
        when(col("not_action"), ~is_listed)
        .when(col("allows"), is_listed.eqNullSafe(True))
        .otherwise(is_listed)
    )

    needs_all_actions = col("not_action") | exists("actions", is_pattern)
    list_join_keys = when(needs_all_actions, lit([EVERY_ACTION])).otherwise(
        array_union("actions", lit([EVERY_PATTERN]))
    )
    action_join_key = when(is_pattern(col("action")), EVERY_PATTERN).otherwise(
        col("action")
    )
    candidate_pairs = lookup(
        action_lists.withColumn("heading", explode(list_join_keys)),
        resource_actions.withColumn(
            "heading", explode(array(action_join_key, lit(EVERY_ACTION)))
        ),
        ["resource_id", "heading"],
    )
    return (
        candidate_pairs.drop("heading")
        .withColumn("concerned", pushdown_barrier(matches_action))
        .filter(~col("concerned").eqNullSafe(False))
    )


def _count_applicable_statements(rules: DataFrame) -> DataFrame:
    """Count the statements that definitely apply and those that may apply, per resource, caller and `action`."""

    def count_statements(effect: Column, certainty: bool | None) -> Column:
        matches_caller, matches_unnamed = (
            (col(name) & col("concerned")).eqNullSafe(certainty)
            for name in ("applies", "unnamed")
        )
        delta = matches_caller.cast("long") - (
            matches_unnamed & ~_is_placeholder_account()
        ).cast("long")
        return F.sum(when(effect, delta * col("statements")).otherwise(0))

    counts = (
        count_statements(effect, certainty)
        for effect in (col("allows"), ~col("allows"))
        for certainty in (True, None)
    )
    aliased_counts = (
        count.alias(name)
        for name, count in zip(STATEMENT_COUNT_COLUMNS, counts, strict=True)
    )
    return rules.groupBy(*CALLER_COLUMNS, "action").agg(*aliased_counts)
