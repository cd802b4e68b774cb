"""Normalize raw policies to a canonical form, leaving all other content unchanged."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    create_map,
    exists,
    flatten,
    format_string,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)

from grantlens.functions.arns import iam_arn, is_bare_account
from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import ANY_ARRAY, Json
from grantlens.functions.labels import format_list
from grantlens.functions.statements import Statement, map_statements, read_policy
from grantlens.model import ANYONE

# Spark parses numbers with an exponent or more than 38 digits as doubles, which may lose precision.
_INEXACT_NUMBER = r"-?(?:[\d.]++[eE][+-]?\d++|[\d.]{39,}+)"
_UP_TO_INEXACT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER})[\d.-]++)*+)({_INEXACT_NUMBER})'


def _canonical_principal(entry: Column) -> Column:
    text = Json(entry).cast("string")
    return when(is_bare_account(text), iam_arn(text, "root").cast("variant")).otherwise(
        entry
    )


def _canonical_statement(value: Column) -> Column:
    statement = Json(value)
    principal = statement["Principal"]
    aws_principals = to_variant_object(
        transform(principal["AWS"].elements(), _canonical_principal)
    )
    normalized_principal = principal.with_member("AWS", aws_principals)
    wildcard_principal = to_variant_object(create_map(lit("AWS"), lit([ANYONE])))
    return (
        when(
            principal["AWS"].exists(),
            statement.with_member("Principal", normalized_principal),
        )
        .when(
            principal.scalar() == ANYONE,
            statement.with_member("Principal", wildcard_principal),
        )
        .otherwise(value)
    )


def _has_shorthand(statement: Statement) -> Column:
    principal = statement.json["Principal"]
    has_bare_account = exists(
        principal["AWS"].cast("array<string>"),
        lambda entry: is_bare_account(entry).eqNullSafe(True),
    )
    return coalesce(
        has_bare_account,
        principal["AWS"].exists() | principal.scalar().eqNullSafe(ANYONE),
    )


def _needs_rewriting(policy: Json) -> Column:
    """Check whether a policy differs from its canonical form. This is much cheaper than rewriting it."""
    shorthand_flags = map_statements(policy, _has_shorthand, ["Principal"])
    return ~policy["Statement"].is_array() | array_contains(shorthand_flags, True)


def _canonicalize_policy(policy: Json) -> Column:
    """Convert `Statement` and `Principal.AWS` to arrays and expand bare account ids to root ARNs."""
    statement_field = policy["Statement"]
    has_statements = (
        statement_field.is_array() | statement_field.cast("string").isNotNull()
    )
    statements = when(
        has_statements, transform(statement_field.elements(), _canonical_statement)
    ).otherwise(array())
    return policy.with_member("Statement", to_variant_object(statements))


def _serialize_policy(canonical: Column, original: Column) -> Column:
    """Serialize the `canonical` form of the policy text `original` without losing numeric precision.

    In the rare case that parsing could round a number, the policy is canonicalized again with each such
    number quoted. The quoted value is prefixed with the text's hash so it cannot collide with other strings.
    """
    marker = md5(original)
    quoted = regexp_replace(
        original, lit(_UP_TO_INEXACT_NUMBER), format_string('$1"%s$2"', marker)
    )
    rewritten = bind(
        try_parse_json(quoted),
        lambda policy: _canonicalize_policy(Json(policy)).cast("string"),
    )
    unquoted = regexp_replace(
        rewritten, format_string('"%s([^"]+)"', marker), lit("$1")
    )
    return when(original.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER}"), unquoted).otherwise(
        canonical.cast("string")
    )


@cache
def normalized_text(column: str) -> Column:
    """Normalize the policy text in `column`. Return it unchanged if already canonical, or null if malformed."""
    text = col(column)
    return read_policy(
        text,
        lambda raw: when(
            _needs_rewriting(raw), _serialize_policy(_canonicalize_policy(raw), text)
        ).otherwise(text),
    )


@cache
def normalization(column: str) -> Column:
    """Return a struct of the canonical `policy`, a `changed` flag, `statement_count` and `principals`."""

    def build_result(changed: Column, canonical: Column) -> Column:
        principals = map_statements(
            Json(canonical), lambda statement: statement.principals, ["Principal"]
        )
        return struct(
            _serialize_policy(canonical, col(column)).alias("policy"),
            changed.alias("changed"),
            size(Json(canonical)["Statement"].cast(ANY_ARRAY))
            .cast("long")
            .alias("statement_count"),
            format_list(flatten(principals)).alias("principals"),
        )

    def normalize(raw: Json, changed: Column) -> Column:
        return bind(
            when(changed, _canonicalize_policy(raw)).otherwise(raw.cast("variant")),
            partial(build_result, changed),
        )

    return read_policy(
        col(column), lambda raw: bind(_needs_rewriting(raw), partial(normalize, raw))
    )
