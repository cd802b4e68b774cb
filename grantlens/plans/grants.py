"""Jobs that flatten policies and share lists into tables of statements, principals and grants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantlens.operators import inventory, statements
from grantlens.operators.documents import (
    parse_documents,
    parse_shares,
    get_share_documents,
)
from grantlens.operators.findings import count_share_entries
from grantlens.plans.common import quarantine_unreadable, prepare_with_audited_account
from grantlens.scale.execution import run_concurrently
from grantlens.sinks.quarantine import quarantine
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import open_output

GRANTS = "grants"


def policy_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each policy statement with its ID, its effect and whether it has a condition."""
    headers = statements.get_statement_headers(
        read_snapshot(spark, data_dir).attributes
    )
    return quarantine_unreadable(
        headers, open_output(spark, output_dir, "policy_statements")
    )


def allowed_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principals in each Allow statement with their account IDs."""
    return statements.get_allowed_principals(read_snapshot(spark, data_dir).attributes)


def condition_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts allowed by each statement's condition, or '*' if it does not restrict accounts."""
    return statements.condition_accounts(read_snapshot(spark, data_dir).attributes)


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per resource, the accounts allowed by both the principals and the condition of at least one statement."""
    return statements.get_effective_grants(read_snapshot(spark, data_dir).attributes)


def share_grants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the grantees of all shared snapshots and images, and whether each is an organization member."""
    snapshot = read_snapshot(spark, data_dir)
    parsed, account = prepare_with_audited_account(
        snapshot, lambda: parse_shares(get_share_documents(snapshot))
    )
    shares = quarantine_unreadable(
        parsed, open_output(spark, output_dir, "share_grants")
    )
    return count_share_entries(shares, snapshot.members, account).drop(
        "table_name", "owner_account"
    )


def grant_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every grant in the organization as one table, with the grantee's relation to the owner."""
    snapshot = read_snapshot(spark, data_dir)
    documents = parse_documents(snapshot).materialized()
    grants = inventory.grant_inventory(snapshot.resources, snapshot.members, *documents)
    with open_output(spark, output_dir, "grant_inventory") as output:
        run_concurrently(
            spark,
            partial(output.replace, GRANTS, grants),
            partial(quarantine, output, *documents),
        )
    return output.read(GRANTS)
