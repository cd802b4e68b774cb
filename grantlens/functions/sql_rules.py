"""The audit's account extraction rules, exposed as Spark SQL functions for ad hoc queries.

Spark inlines SQL functions into the calling query, so they run as fast as the equivalent column
expressions. Null input returns null, or no rows for table functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from grantlens.functions.arns import ARN_PREFIX, BARE_ACCOUNT_PATTERN
from grantlens.functions.share_lists import EVERYONE_GROUP
from grantlens.functions.statements import ALLOW, NARROWING_KEYS

# A SQL function cannot be called on a lambda variable, so shared logic is built as SQL string fragments.


def _scalar(expr: str) -> str:
    is_container = f"try_cast({expr} AS STRUCT<>) IS NOT NULL OR try_cast({expr} AS ARRAY<VARIANT>) IS NOT NULL"
    return f"if({is_container}, NULL, try_cast({expr} AS STRING))"


def _elements(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS ARRAY<VARIANT>), array({expr}))"


def _entries(expr: str) -> str:
    return (
        f"array_compact(transform({_elements(expr)}, element -> {_scalar('element')}))"
    )


def _arn_account(arn: str) -> str:
    return f"if({arn} = '*', {arn}, split_part({arn}, ':', 5))"


def _identifier_account(identifier: str) -> str:
    return f"if(startswith({identifier}, '{ARN_PREFIX}'), {_arn_account(identifier)}, {identifier})"


def _narrowing_entries(operator: str) -> str:
    clauses = f"coalesce(map_entries(try_variant_get(tests, '$.{operator}', 'MAP<STRING, VARIANT>')), array())"
    keys = ", ".join(f"'{key}'" for key in NARROWING_KEYS[operator])
    matching_clauses = f"filter({clauses}, clause -> lower(clause.key) IN ({keys}))"
    return (
        f"flatten(transform({matching_clauses}, clause -> {_entries('clause.value')}))"
    )


def _table_function_body(column_ddl: str, array_expr: str) -> str:
    return f"RETURNS TABLE({column_ddl}) RETURN SELECT explode({array_expr})"


_GROUP, _USER = (
    f"try_variant_get(permission, '$.{name}')" for name in ("Group", "UserId")
)
_PRINCIPAL, _AWS = (
    f"try_variant_get(statement, '$.{path}')" for path in ("Principal", "Principal.AWS")
)
_PRINCIPALS = (
    f"if(try_cast({_PRINCIPAL} AS STRING) = '*', array('*'), {_entries(_AWS)})"
)
_STATEMENTS = _elements("try_variant_get(policy, '$.Statement')")

# Maps each function signature to its definition. A definition may call the functions above it.
SQL_FUNCTIONS = {
    "parse_document(document STRING)": """
        RETURNS VARIANT RETURN transform(
          array(try_parse_json(concat('[', document, ',', string(xxhash64(document)), ']'))),
          pair -> if(try_variant_get(pair, '$[1]', 'BIGINT') = xxhash64(document), try_variant_get(pair, '$[0]'), NULL)
        )[0]""",
    "scalar_text(value VARIANT)": f"RETURNS STRING RETURN {_scalar('value')}",
    "statements_of(policy VARIANT)": _table_function_body(
        "statement VARIANT",
        f"filter({_STATEMENTS}, element -> try_cast(element AS STRUCT<>) IS NOT NULL)",
    ),
    "arn_account_id(arn STRING)": f"RETURNS STRING RETURN {_arn_account('arn')}",
    "all_to_star(name STRING)": f"RETURNS STRING RETURN if(lower(name) = '{EVERYONE_GROUP}', '*', name)",
    "snapshot_account_id(permission VARIANT)": f"""
        RETURNS STRING RETURN all_to_star(scalar_text(if(try_cast({_GROUP} AS STRING) IS NULL, {_USER}, {_GROUP})))""",
    "extract_account_ids(name STRING)": _table_function_body(
        "account_id STRING", f"array_compact(array({_identifier_account('name')}))"
    ),
    "allowed_account_ids(statement VARIANT)": _table_function_body(
        "account_id STRING",
        f"""if(
          try_variant_get(statement, '$.Effect', 'STRING') = '{ALLOW}',
          array_distinct(
            transform({_PRINCIPALS}, name -> if(name RLIKE r'{BARE_ACCOUNT_PATTERN}', name, {_arn_account("name")}))
          ),
          NULL
        )""",
    ),
    "condition_allowed_accounts(tests VARIANT)": _table_function_body(
        "account_id STRING",
        f"""transform(
          array(concat({", ".join(map(_narrowing_entries, NARROWING_KEYS))})),
          names -> CASE
            WHEN size(names) > 0 THEN array_distinct(transform(names, name -> {_identifier_account("name")}))
            WHEN tests IS NOT NULL THEN array('*')
          END
        )[0]""",
    ),
}


def install_sql_functions(spark: SparkSession) -> None:
    """Register the SQL functions in this session, replacing any existing definitions."""
    for signature, definition in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} {definition}")
