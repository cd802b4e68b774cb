"""Jobs that support the manual review of findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantlens.functions.access import is_exposed
from grantlens.operators import remediation, reviews
from grantlens.operators.documents import parse_documents
from grantlens.operators.inventory import (
    get_grants_with_owner,
    get_grants_with_relation,
)
from grantlens.operators.report import in_report_order_per_owner
from grantlens.plans.common import get_audited_findings, get_org_wide_findings
from grantlens.scale.execution import materialize
from grantlens.sinks.quarantine import quarantine
from grantlens.sources.files import read_crawl, read_reviews
from grantlens.sources.snapshot import Snapshot, read_snapshot
from grantlens.storage.store import open_output

SUPPRESSED_FINDINGS = "suppressed_findings"
CHANGED_DOCUMENTS = "changed_documents"


def open_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return unresolved exposed findings and write accepted findings to a separate table."""
    findings = get_org_wide_findings(read_snapshot(spark, data_dir))
    # Exposed findings sort first in every report, so filtering out the rest preserves their ordinals.
    exposed = findings.filter(is_exposed(col("access")))
    ranked = in_report_order_per_owner(
        exposed.select("owner_account", "arn", "access", "table_name", "resource_id")
    )
    review_queue = ranked.select("owner_account", "ordinal", "arn", "access")
    with_decisions = materialize(
        reviews.with_decision(review_queue, read_reviews(spark, data_dir))
    )
    with open_output(spark, output_dir, "open_findings") as output:
        output.replace(
            SUPPRESSED_FINDINGS, reviews.filter_accepted_findings(with_decisions)
        )
    return reviews.open_findings(with_decisions).select(
        *review_queue.columns, "review_state", "review_id", "reviewed_at"
    )


def stale_acceptances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted findings that need another review because the resource has since gained external grantees."""
    snapshot = read_snapshot(spark, data_dir)
    snapshot_grants = get_grants_with_owner(
        snapshot.resources, *parse_documents(snapshot)
    )
    crawl_feed = read_crawl(spark, data_dir)
    return reviews.find_stale_acceptances(
        crawl_feed, read_reviews(spark, data_dir), snapshot_grants, snapshot.members
    )


def fix_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each finding marked unintended: fixed, reopened, still open or not yet recrawled."""
    members = read_snapshot(spark, data_dir).members
    return reviews.track_fix_status(
        read_crawl(spark, data_dir), read_reviews(spark, data_dir), members
    )


def exposure_remediation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    review_dir: str | None = None,
) -> DataFrame:
    """Remediate unintended exposures in a copy of the snapshot and report who else would lose access.

    Writes the copy and each changed document, including its original text, to the output directory.
    Reviews are read from `review_dir`, which defaults to `data_dir`.
    """
    snapshot = read_snapshot(spark, data_dir)
    arns = materialize(reviews.unintended(read_reviews(spark, review_dir or data_dir)))
    affected = remediation.filter_snapshot_by_arns(snapshot, arns)
    documents = parse_documents(affected).materialized()
    exposures = materialize(
        remediation.get_exposures(
            get_grants_with_relation(affected.resources, snapshot.members, *documents)
        )
    )
    with open_output(spark, output_dir, "exposure_remediation") as output:
        output.replace(
            CHANGED_DOCUMENTS, remediation.changed_documents(affected, exposures)
        )
        output.replace_all(
            remediation.apply_corrections(snapshot, output.read(CHANGED_DOCUMENTS))
        )
        quarantine(output, *documents)
    remediated = remediation.filter_snapshot_by_arns(
        Snapshot(spark, output.read), exposures
    )
    grants = get_grants_with_owner(remediated.resources, *parse_documents(remediated))
    return remediation.summarize_remediation(
        exposures, output.read(CHANGED_DOCUMENTS), grants
    )


def review_sample(
    spark: SparkSession, data_dir: str, k: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Sample `k` findings per service and access class for spot checks. Deterministic for a given `salt`."""
    return reviews.stratified_sample(
        get_audited_findings(read_snapshot(spark, data_dir)), k, salt
    )
