"""Parse policy statements and resolve the accounts they grant access to."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from grantlens.functions.arns import identifier_account, principal_account
from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import Json, read_json
from grantlens.model import ANYONE

ALLOW = "Allow"
DENY = "Deny"

# The statement fields that determine who is granted access.
GRANT_MEMBERS = ("Effect", "Principal", "Condition")

# Lowercase condition keys that restrict a statement to specific accounts, and the supported operators.
ACCOUNT_KEYS = (
    "aws:principalaccount",
    "aws:sourceaccount",
    "aws:sourceowner",
    "kms:calleraccount",
)
ARN_KEYS = ("aws:principalarn", "aws:sourcearn")
NARROWING_KEYS = {"StringEquals": ACCOUNT_KEYS + ARN_KEYS, "ArnEquals": ARN_KEYS}

# Other condition keys: the caller's organization, a role's external ID, and the source of a service request.
ORGANIZATION_KEY = "aws:principalorgid"
EXTERNAL_ID_KEY = "sts:externalid"
SOURCE_ARN_KEY = "aws:sourcearn"
SOURCE_ACCOUNT_KEYS = ("aws:sourceaccount", "aws:sourceowner")
SOURCE_KEYS = (SOURCE_ARN_KEY, *SOURCE_ACCOUNT_KEYS)


class Statement:
    """Column expressions for a statement, built from its JSON or a subset of its fields. Arrays are never null."""

    def __init__(self, json: Json | Mapping[str, Json]) -> None:
        self.json = json

    @cached_property
    def sid(self) -> Column:
        return self.json["Sid"].string()

    @cached_property
    def effect(self) -> Column:
        return self.json["Effect"].string()

    @cached_property
    def allows(self) -> Column:
        return self.json["Effect"].cast("string").eqNullSafe(ALLOW)

    @cached_property
    def denies(self) -> Column:
        return self.json["Effect"].cast("string").eqNullSafe(DENY)

    @cached_property
    def actions(self) -> Column:
        return self.json["Action"].entries()

    @cached_property
    def covers_every_action(self) -> Column:
        """Whether any action is a global ('*') or service-wide ('service:*') wildcard."""
        return exists(
            self.actions, lambda action: (action == "*") | action.endswith(":*")
        )

    @cached_property
    def principals(self) -> Column:
        """The account principals in document order, regardless of the effect."""
        return account_principals(self.json["Principal"])

    @cached_property
    def principal_accounts(self) -> Column:
        return transform(self.principals, principal_account)

    @cached_property
    def principal_kinds(self) -> Column:
        """The principal types in the statement, such as AWS, Service or Federated."""
        principal = self.json["Principal"]
        return when(principal.scalar() == ANYONE, lit(["AWS"])).otherwise(
            principal.members()["key"]
        )

    @cached_property
    def has_condition(self) -> Column:
        return size(self.json["Condition"].members()) > 0

    @cached_property
    def clauses(self) -> Column:
        """All condition clauses as (operator, key, value) structs."""

        def extract_clauses(block: Column) -> Column:
            members = Json(block["value"]).members()
            return transform(
                members, lambda member: member.withField("operator", block["key"])
            )

        return flatten(transform(self.json["Condition"].members(), extract_clauses))

    @cached_property
    def tests(self) -> Column:
        """The `clauses` normalized to structs of `operator`, lowercase `key` and `expected` values."""

        def normalize_clause(clause: Column) -> Column:
            return struct(
                clause["operator"].alias("operator"),
                lower(clause["key"]).alias("key"),
                Json(clause["value"]).entries().alias("expected"),
            )

        return transform(self.clauses, normalize_clause)

    def plain_or_negated(self, name: str) -> Json:
        """Return an element such as Action, falling back to its negated form such as NotAction."""
        return Json(
            coalesce(
                self.json[name].cast("variant"), self.json[f"Not{name}"].cast("variant")
            )
        )

    def negates(self, name: str) -> Column:
        """Return whether `plain_or_negated` resolves to the negated form, which lists exclusions."""
        return ~self.json[name].exists() & self.json[f"Not{name}"].exists()

    def clauses_under(self, operator: str) -> Column:
        """Return the (key, value) clauses for one condition operator."""
        return self.json["Condition"][operator].members()

    @cached_property
    def condition_keys(self) -> Column:
        """The clauses formatted as 'Operator/key', with the key lowercased."""
        return transform(
            self.clauses,
            lambda clause: concat_ws("/", clause["operator"], lower(clause["key"])),
        )

    @cached_property
    def narrowing_accounts(self) -> Column:
        """The accounts that the condition restricts the statement to, including duplicates."""
        clauses = (
            clauses_with_keys(self.clauses_under(operator), keys)
            for operator, keys in NARROWING_KEYS.items()
        )
        return transform(_all_entries(concat(*clauses)), identifier_account)

    @cached_property
    def condition_accounts(self) -> Column:
        """The distinct accounts allowed by the condition, or the wildcard if it specifies none."""
        distinct = array_distinct(self.narrowing_accounts)
        return bind(
            distinct,
            lambda accounts: when(size(accounts) > 0, accounts).otherwise(
                lit([ANYONE])
            ),
        )

    @cached_property
    def grants(self) -> Column:
        """The accounts granted access after applying the condition to the principals, including duplicates."""

        def apply_condition(accounts: Column) -> Column:
            common = bind(
                self.narrowing_accounts,
                lambda allowed: _common_accounts(accounts, allowed),
            )
            return when(
                self.json["Condition"].is_object() & (size(accounts) > 0), common
            ).otherwise(accounts)

        return when(
            self.allows, bind(self.principal_accounts, apply_condition)
        ).otherwise(array())

    def grants_of(self, principal: Column) -> Column:
        """Return the accounts that a principal resolves to under this statement's condition."""
        accounts = array(principal_account(principal))
        return bind(
            self.narrowing_accounts, lambda allowed: _common_accounts(accounts, allowed)
        )

    @cached_property
    def grantees(self) -> Column:
        """The distinct accounts granted access."""
        return array_distinct(self.grants)

    @cached_property
    def granted_principals(self) -> Column:
        """The principals whose own account is among the grantees."""

        def filter_principals(allowed: Column) -> Column:
            return F.filter(
                self.principals,
                lambda principal: _allows_anyone(allowed)
                | array_contains(allowed, principal_account(principal)),
            )

        return when(
            self.allows, bind(self.narrowing_accounts, filter_principals)
        ).otherwise(array())


def _has_wildcard(accounts: Column) -> Column:
    return exists(accounts, lambda account: account == ANYONE)


def _allows_anyone(narrowing_accounts: Column) -> Column:
    return (size(narrowing_accounts) == 0) | _has_wildcard(narrowing_accounts)


def _common_accounts(accounts: Column, allowed: Column) -> Column:
    """Intersect the principals' accounts with those allowed by a condition. The wildcard matches every account."""
    matched = when(_allows_anyone(allowed), accounts).otherwise(
        array_intersect(accounts, allowed)
    )
    return concat(matched, when(_has_wildcard(accounts), allowed).otherwise(array()))


def account_principals(principal: Json) -> Column:
    """Return the `AWS` entries of a Principal or NotPrincipal element. A bare '*' yields the wildcard."""
    return (
        when(principal.is_object(), principal["AWS"].entries())
        .when(principal.cast("string") == ANYONE, lit([ANYONE]))
        .otherwise(array())
    )


def clauses_with_keys(clauses: Column, keys: Sequence[str]) -> Column:
    """Return the clauses whose key is in `keys`, ignoring case. `keys` must be lowercase."""
    return F.filter(clauses, lambda clause: lower(clause["key"]).isin(*keys))


def clause_entries(clauses: Column, keys: Sequence[str]) -> Column:
    """Return the flattened values of the clauses that match `keys`."""
    return _all_entries(clauses_with_keys(clauses, keys))


def _all_entries(clauses: Column) -> Column:
    return flatten(transform(clauses, lambda clause: Json(clause["value"]).entries()))


def read_policy(text: Column, reader: Callable[[Json], Column]) -> Column:
    """Parse a policy document and apply `reader` to it. Return null if the text is not a JSON object."""
    return read_json(text, lambda policy: when(policy.is_object(), reader(policy)))


def map_statements(
    policy: Json,
    func: Callable[[Statement], Column],
    fields: Sequence[str] = GRANT_MEMBERS,
) -> Column:
    """Apply `func` to each statement of a policy and return an array. Only `fields` are available to `func`.

    Extracting the fields in a single cast avoids copying each statement and repeating the lookup on every access.
    """
    fields_ddl = ",".join(f"{name}:variant" for name in fields)
    statements = policy["Statement"].elements(f"struct<{fields_ddl}>")
    return transform(
        statements,
        lambda values: func(Statement({name: Json(values[name]) for name in fields})),
    )


# Building these large expressions takes hundreds of JVM calls, so they are cached by column name.


@cache
def statement_in(column: str) -> Statement:
    """Wrap a variant column in a `Statement`."""
    return Statement(Json(col(column)))


@cache
def policy_grantees(column: str) -> Column:
    """Return the distinct accounts granted access by the policy text in `column`, or null if it cannot be parsed."""
    grants = read_policy(
        col(column),
        lambda policy: map_statements(policy, lambda statement: statement.grants),
    )
    return array_distinct(flatten(grants))


@cache
def policy_trust(column: str) -> Column:
    """Return a struct of the policy's distinct `grantees` and the `principals` granted access."""

    def extract_trust(statement: Statement) -> Column:
        return struct(
            statement.grants.alias("grantees"),
            statement.granted_principals.alias("principals"),
        )

    def merge(trusts: Column) -> Column:
        arrays = (
            array_distinct(flatten(trusts[name])).alias(name)
            for name in ("grantees", "principals")
        )
        return struct(*arrays)

    return read_policy(
        col(column), lambda policy: bind(map_statements(policy, extract_trust), merge)
    )
