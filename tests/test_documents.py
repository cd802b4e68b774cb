"""Test policy parsing and normalization against a pure-Python reference on arbitrarily structured documents."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grantlens.functions.normalize import normalization, normalized_text
from grantlens.functions.sql_rules import install_sql_functions
from grantlens.functions.statements import policy_grantees
from grantlens.plans.ad_hoc import sql_functions
from grantlens.plans.importing import policy_normalize
from grantlens.sinks.quarantine import QUARANTINE
from grantlens.storage.store import Store
from tests import brute_force
from tests.estate import Estate, root

identifiers = st.sampled_from(
    ["*", "1", "2", root("1"), root("2"), root("*"), "arn:", ""]
) | st.text(max_size=8)
values = st.recursive(
    identifiers | st.integers(0, 2) | st.booleans() | st.none(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["AWS", "aws"]), children),
    max_leaves=4,
)
condition_blocks = st.dictionaries(
    st.sampled_from(["aws:SourceArn", "AWS:SOURCEARN", "aws:SourceOwner", "other"]),
    values,
)
principals = st.just("*") | st.fixed_dictionaries({"AWS": values})
statements = st.fixed_dictionaries(
    {"Effect": st.sampled_from(["Allow", "Allow", "Deny"]), "Principal": principals},
    optional={
        "Condition": st.dictionaries(
            st.sampled_from(["StringEquals", "ArnEquals", "Bool"]), condition_blocks
        )
    },
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(statements, min_size=20, max_size=20))
def test_grantees_match_brute_force_for_single_combined_and_reversed_statements(
    spark, generated
):
    documents = [
        json.dumps({"Statement": value})
        for value in (*generated, generated, generated[::-1])
    ]
    parsed = spark.createDataFrame(pa.table({"document": documents})).select(
        "document", policy_grantees("document")
    )
    for document, grantees in parsed.collect():
        assert sorted(grantees) == sorted(brute_force.policy_grantees(document))


@pytest.mark.parametrize("organization", ["sample", "awkward"])
def test_normalization_matches_brute_force_and_preserves_grants(
    spark, tmp_path, request, organization
):
    expected = request.getfixturevalue(organization)
    texts_by_id = {
        row["attribute_id"]: row["document"]
        for row in expected.rows("policy_attributes")
    }
    rows = policy_normalize(spark, expected.data_dir, str(tmp_path)).collect()

    assert sorted(row.attribute_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        text = texts_by_id[row.attribute_id]
        expected_policy = brute_force.normalize_policy(text)
        if expected_policy is None:
            assert row[2:] == (False, None, None, None, None)
            continue
        assert json.loads(row.policy) == expected_policy
        assert (row.is_valid, row.changed) == (
            True,
            expected_policy != json.loads(text),
        )
        assert row.statement_count == len(expected_policy["Statement"])
        expected_principals = (
            name
            for item in expected_policy["Statement"]
            for name in brute_force.principals(brute_force.as_object(item))
        )
        assert row.principals == ", ".join(expected_principals)
        assert brute_force.policy_grantees(row.policy) == brute_force.policy_grantees(
            text
        )

    quarantined = {
        int(row.row_key): row.document
        for row in Store(spark, str(tmp_path)).read(QUARANTINE).collect()
    }
    assert quarantined == {
        row.attribute_id: texts_by_id[row.attribute_id]
        for row in rows
        if not row.is_valid
    }


def test_normalization_is_idempotent(spark, tmp_path, awkward):
    estate = Estate()
    estate.resource(
        "a",
        *(row.policy for row in policy_normalize(spark, awkward.data_dir).collect()),
    )
    assert {
        row.changed for row in policy_normalize(spark, estate.write(tmp_path)).collect()
    } == {False}


def test_normalization_preserves_numeric_precision(spark):
    def make_policy(principal: str, value: str) -> str:
        return f'{{"Statement": [{{"Principal": {principal}, "Condition": {{"NumericEquals": {{"n": {value}}}}}}}]}}'

    values = [
        "1234567890" * 4,
        "1e400",
        "-1.5E-400",
        "0." + "123456789" * 5,
        "1.50",
        "-7",
    ]
    values += [
        r'[true, 1e3, "a\", 1e3", ": 2e400", "\\", -3e400, 4]',
        "[" + '"1",2,' * 50_000 + "1e400]",
    ]
    rows = [
        (value, make_policy(principal, value))
        for value in values
        for principal in ('"*"', '{"AWS": ["*"]}')
    ]
    results = spark.createDataFrame(rows, "value string, text string").select(
        "value", normalization("text")["policy"], normalized_text("text")
    )
    for value, *texts in results.collect():
        expected = json.loads(make_policy('{"AWS": ["*"]}', value), parse_float=Decimal)
        assert [json.loads(text, parse_float=Decimal) for text in texts] == [
            expected,
            expected,
        ]


def test_sql_functions_return_null_or_no_rows_for_null_input(spark):
    install_sql_functions(spark)
    scalars = spark.sql(
        "SELECT arn_account_id(NULL), all_to_star(NULL), snapshot_account_id(NULL)"
    ).first()
    assert tuple(scalars) == (None, None, None)
    for function in (
        "extract_account_ids",
        "allowed_account_ids",
        "condition_allowed_accounts",
        "statements_of",
    ):
        assert spark.sql(f"SELECT * FROM {function}(NULL)").collect() == []


def test_sql_functions_explode_raw_policies_into_statements(spark, awkward):
    query = """
        WITH policy AS (
          SELECT parse_document(attr_value) AS parsed FROM resource_attribute
          WHERE type = 'Metadata' AND attr_name = 'Policy'
        )
        SELECT count(*) FROM policy, LATERAL statements_of(parsed)
    """
    assert (
        sql_functions(spark, awkward.data_dir, query).first()[0]
        == awkward["policy_statements"].num_rows
    )
