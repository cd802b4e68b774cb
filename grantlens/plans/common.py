"""Setup steps shared by the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from grantlens.functions.labels import EMPTY_LABEL
from grantlens.operators.documents import parse_documents
from grantlens.operators.findings import build_all_findings
from grantlens.operators.imports import (
    ReportMetadata,
    describe_latest_import,
    require_metadata,
)
from grantlens.operators.inventory import grant_inventory, get_grants_with_relation
from grantlens.scale.execution import run_concurrently, materialize
from grantlens.sinks.quarantine import quarantine
from grantlens.sources.snapshot import Snapshot
from grantlens.storage.store import Store


def get_report_metadata(
    snapshot: Snapshot, generated_at: datetime | None = None, tz: str = "UTC"
) -> ReportMetadata:
    """Return the audited account and its organization from the latest completed import."""
    return require_metadata(
        describe_latest_import(
            snapshot.import_jobs, snapshot.providers, generated_at, tz
        )
    )


def get_organization_id(snapshot: Snapshot) -> str | None:
    """Return the organization ID from the latest completed import, or None if unavailable."""
    latest = (
        describe_latest_import(snapshot.import_jobs, snapshot.providers)
        .select("organization")
        .first()
    )
    return (
        latest.organization if latest and latest.organization != EMPTY_LABEL else None
    )


def prepare_with_audited_account[T](
    snapshot: Snapshot, prepare: Callable[[], T]
) -> tuple[T, str]:
    """Run `prepare` concurrently with the audited account lookup and return both results."""
    metadata, result = run_concurrently(
        snapshot.spark, lambda: get_report_metadata(snapshot), prepare
    )
    return result, metadata.account


def get_audited_findings(snapshot: Snapshot) -> DataFrame:
    """Return all findings, unordered, classified relative to the audited account."""
    return build_all_findings(
        snapshot,
        *prepare_with_audited_account(snapshot, lambda: parse_documents(snapshot)),
    )


def get_org_wide_findings(snapshot: Snapshot) -> DataFrame:
    """Return all findings, unordered, classified relative to each resource's owner account."""
    return build_all_findings(snapshot, parse_documents(snapshot), owner=None)


def grants_of(snapshot: Snapshot) -> DataFrame:
    """Return all grants with the grantee's relation to the owner, including duplicates."""
    return get_grants_with_relation(
        snapshot.resources, snapshot.members, *parse_documents(snapshot)
    )


def get_grant_inventory(snapshot: Snapshot) -> DataFrame:
    """Return the same grants as `grants_of`, deduplicated."""
    return grant_inventory(
        snapshot.resources, snapshot.members, *parse_documents(snapshot)
    )


def quarantine_unreadable(parsed: DataFrame, output: Store) -> DataFrame:
    """Materialize the documents to avoid reparsing, quarantine the malformed ones and return the valid ones."""
    materialized = materialize(parsed)
    with output:
        quarantine(output, materialized)
    return materialized.filter("rejection IS NULL").drop("rejection")
