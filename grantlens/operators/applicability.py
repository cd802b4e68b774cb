"""Explain access decisions by evaluating which accounts each policy statement applies to, regardless of its effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat,
    explode,
    flatten,
    forall,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from grantlens.functions.arns import is_bare_account, principal_account
from grantlens.functions.callers import (
    CALLER_KEYS,
    evaluate_caller_condition,
    evaluate_organization_condition,
    principals_match_account,
)
from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import Json
from grantlens.functions.statements import (
    ORGANIZATION_KEY,
    Statement,
    account_principals,
    read_policy,
)
from grantlens.model import ANYONE
from grantlens.operators.documents import parse_policy_documents, get_policy_documents
from grantlens.operators.ownership import with_membership
from grantlens.scale.execution import union_all
from grantlens.scale.joins import lookup
from grantlens.sources.schemas import ATTRIBUTES, DEPLOYED_POLICIES

OTHER_MEMBER = "org"


def parse_bindings(attributes: DataFrame, deployed: DataFrame) -> DataFrame:
    """Parse the principals and conditions of each policy's `statements` from both source tables.

    Each row is tagged with its `source_table`. Policies that cannot be parsed have a `rejection` instead.
    """

    def parse_statement(element: Column) -> Column:
        statement = Statement(Json(element))
        fields = struct(
            account_principals(statement.plain_or_negated("Principal")).alias(
                "principals"
            ),
            statement.negates("Principal").alias("not_principal"),
            statement.tests.alias("tests"),
        )
        return when(Json(element).is_object(), fields)

    parsed = read_policy(
        col("document"),
        lambda policy: transform(policy["Statement"].elements(), parse_statement),
    )
    deployed_docs = deployed.filter(col("policy").isNotNull()).toDF(
        "attribute_id", "resource_id", "document"
    )
    return union_all(
        parse_policy_documents(docs, table, "statements", parsed).withColumn(
            "source_table", lit(table)
        )
        for table, docs in (
            (ATTRIBUTES, get_policy_documents(attributes)),
            (DEPLOYED_POLICIES, deployed_docs),
        )
    )


def statement_applicability(
    policies: DataFrame, resources: DataFrame, members: DataFrame, org_id: str | None
) -> DataFrame:
    """Evaluate whether each statement `applies` to each account referenced by its resource's policies.

    The result is 'yes', 'no' or 'maybe', where 'maybe' means that it depends on the request. The account id 'org'
    represents any other organization member, and '*' represents any other external account.
    """
    statements = (
        policies.join(
            resources.select(col("id").alias("resource_id")), "resource_id", "semi"
        )
        .select(
            "source_table",
            "attribute_id",
            "resource_id",
            posexplode("statements").alias("place", "parts"),
        )
        .filter(col("parts").isNotNull())
        .select("source_table", "attribute_id", "resource_id", "place", "parts.*")
    )
    supported_conditions = F.filter(
        "tests", lambda condition: condition["key"].isin(*CALLER_KEYS, ORGANIZATION_KEY)
    )
    referenced = transform(
        concat("principals", flatten(supported_conditions["expected"])),
        principal_account,
    )
    accounts = array_union(
        F.filter(referenced, is_bare_account), lit([OTHER_MEMBER, ANYONE])
    )
    resource_accounts = statements.select(
        "resource_id", explode(accounts).alias("account_id")
    ).distinct()
    callers = with_membership(resource_accounts, members)

    account_id = col("account_id")
    account = when(~account_id.isin(OTHER_MEMBER, ANYONE), account_id)

    def evaluate_condition(condition: Column) -> Column:
        if_member, if_external = (
            evaluate_organization_condition(condition, org_id, is_member)
            for is_member in (True, False)
        )
        org_result = when(
            col("in_org") | (account_id == OTHER_MEMBER), if_member
        ).otherwise(if_external)
        caller_result = when(
            condition["key"].isin(*CALLER_KEYS),
            evaluate_caller_condition(condition, account),
        )
        return caller_result.when(condition["key"] == ORGANIZATION_KEY, org_result)

    applies = (
        principals_match_account(col("principals"), account) != col("not_principal")
    ) & forall("tests", evaluate_condition)
    return lookup(statements, callers, "resource_id").select(
        "source_table",
        col("attribute_id").alias("policy_id"),
        "resource_id",
        (col("place").cast("long") + 1).alias("statement_no"),
        "account_id",
        bind(
            applies,
            lambda result: when(result, "yes").when(~result, "no").otherwise("maybe"),
        ).alias("applies"),
    )
