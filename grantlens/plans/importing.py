"""Jobs that ingest the crawl feed, merge it into the snapshot and report the resulting changes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from grantlens.functions.resources import in_catalog
from grantlens.model import SUPPORTED_RESOURCES, Catalog
from grantlens.operators import drift
from grantlens.operators.crawl import with_destination
from grantlens.operators.documents import parse_documents
from grantlens.operators.findings import flatten_findings
from grantlens.operators.merge import (
    describe_merge,
    merge_tables,
    split_crawl_feed,
    drop_stale_updates,
    with_finished_import,
)
from grantlens.operators.statements import normalize_policies
from grantlens.plans.audit import DEFAULT_OPTIONS, AuditOptions, audit
from grantlens.plans.common import get_report_metadata, prepare_with_audited_account
from grantlens.scale.execution import run_concurrently
from grantlens.sinks.quarantine import CRAWL_QUARANTINE, quarantine
from grantlens.sources.cloud_api import CloudApi
from grantlens.sources.crawler import crawl
from grantlens.sources.files import read_crawl, read_table, table_path
from grantlens.sources.schemas import CRAWL_RECORDS, IMPORT_JOBS, MEMBERS, PROVIDERS
from grantlens.sources.snapshot import Snapshot, read_snapshot
from grantlens.storage.filesystem import Folder
from grantlens.storage.store import Store, open_output

MERGED_SNAPSHOT = "snapshot"
IMPORTED = "imported_record"
NORMALIZED_POLICIES = "normalized_policies"


def _read_updates(
    spark: SparkSession, data_dir: str, crawl_path: str | None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the updates for the snapshot in `data_dir` and the tables tracking imported and rejected records."""
    path = crawl_path or table_path(data_dir, CRAWL_RECORDS)
    updates, rejected = split_crawl_feed(read_table(spark, path, CRAWL_RECORDS))
    input_store = Store(spark, data_dir)
    updates, imported = drop_stale_updates(
        updates, input_store.read(IMPORTED) if input_store.has(IMPORTED) else None
    )
    return updates, {IMPORTED: imported, CRAWL_QUARANTINE: rejected}


def import_and_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: AuditOptions = DEFAULT_OPTIONS,
    crawl_path: str | None = None,
    skip_import: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Run the full pipeline: merge the crawl feed into a copy of the snapshot, audit it and write the reports.

    The merged snapshot is published to the `snapshot` subdirectory before any report is written and
    can be used as the next run's `data_dir`. The feed is read from `crawl_path` if set, otherwise `data_dir`.
    """
    output = open_output(spark, output_dir, "import_and_audit")
    snapshot = read_snapshot(spark, data_dir, file_format)
    if not skip_import:
        # Fail fast, before the expensive merge, if the import cannot be attributed to an account.
        get_report_metadata(snapshot)
        updates, tracking_tables = _read_updates(spark, data_dir, crawl_path)
        tables, jobs = run_concurrently(
            spark,
            partial(merge_tables, snapshot, updates),
            partial(
                with_finished_import, snapshot.import_jobs, snapshot.providers, updates
            ),
        )
        unchanged_tables = {MEMBERS: snapshot.members, PROVIDERS: snapshot.providers}
        with Store(spark, f"{output.root.path}/{MERGED_SNAPSHOT}") as merged_store:
            merged_store.replace_all(
                {**tables, **unchanged_tables, **tracking_tables, IMPORT_JOBS: jobs}
            )
        snapshot = Snapshot(spark, merged_store.read)
    return flatten_findings(audit(snapshot, output, options).findings, "ordinal")


def snapshot_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_path: str | None = None,
) -> DataFrame:
    """Merge the crawl feed into stored copies of the resource, attribute and share tables, and report the results."""
    snapshot = read_snapshot(spark, data_dir)
    updates, tracking_tables = _read_updates(spark, data_dir, crawl_path)
    with open_output(spark, output_dir, "snapshot_import") as merged_store:
        merged_store.replace_all({**merge_tables(snapshot, updates), **tracking_tables})
    return describe_merge(snapshot, Snapshot(spark, merged_store.read), updates)


def crawl_accounts(
    spark: SparkSession,
    data_dir: str,
    client_factory: Callable[[], CloudApi],
    crawl_path: str,
    catalog: Catalog = SUPPORTED_RESOURCES,
    callers: int | None = None,
) -> DataFrame:
    """Crawl the snapshot's member accounts using API clients created by `client_factory`.

    The new records are appended to the feed at `crawl_path` and returned. `callers` limits the number
    of concurrent connections to keep the crawl within the provider's rate limits.
    """
    has_records = Folder(spark, crawl_path).exists(".")
    last_id = (
        read_table(spark, crawl_path, CRAWL_RECORDS).agg(F.max("record_id")).first()[0]
        if has_records
        else None
    )
    members = read_snapshot(spark, data_dir).members
    records = crawl(
        members,
        client_factory,
        catalog,
        (last_id or 0) + 1,
        callers or spark.sparkContext.defaultParallelism,
    )
    records.write.mode("append").parquet(crawl_path)
    return records


def crawl_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate the crawl records, write the valid ones and quarantine the rest.

    The output is partitioned into `destination=valid`, which an import can read, and `destination=quarantine`.
    """
    feed = read_crawl(spark, data_dir)
    records = with_destination(
        feed.groupBy(*feed.columns).agg(count("*").alias("deliveries"))
    )
    with open_output(spark, output_dir, "crawl_validation") as output:
        output.replace(CRAWL_RECORDS, records, partition_by=["destination"])
    return output.read(CRAWL_RECORDS).select("record_id", "verdict", "deliveries")


def resource_scope(
    spark: SparkSession, data_dir: str, catalog: Catalog = SUPPORTED_RESOURCES
) -> DataFrame:
    """Return the resources whose service and type are in `catalog`."""
    return read_snapshot(spark, data_dir).resources.filter(in_catalog(catalog))


def policy_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each policy in canonical form so downstream tools do not have to handle shorthand syntax."""
    with open_output(spark, output_dir, "policy_normalize") as output:
        output.replace(
            NORMALIZED_POLICIES,
            normalize_policies(read_snapshot(spark, data_dir).attributes),
        )
        policies = output.read(NORMALIZED_POLICIES)
        quarantine(output, policies)
    return policies.drop("rejection")


def exposure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an import and report new and resolved findings, and changes in severity or external grantees."""
    snapshot = read_snapshot(spark, data_dir)
    documents, account = prepare_with_audited_account(
        snapshot, lambda: parse_documents(snapshot)
    )
    return drift.exposure_drift(
        snapshot, documents, read_crawl(spark, data_dir), account
    )
