"""Derive a snapshot's account and freshness from the import job log."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime, timedelta, timezone
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    min_by,
    split,
    struct,
    unix_micros,
    when,
)

from grantlens.errors import NoImportError
from grantlens.functions.json_values import read_json
from grantlens.functions.labels import organization_label, time_label
from grantlens.functions.times import micros, micros_between
from grantlens.operators.ownership import get_member_accounts
from grantlens.scale.execution import materialize


@dataclass(frozen=True)
class ReportMetadata:
    """Metadata shown in the report header."""

    account: str
    organization: str | None
    imported_label: str
    generated_label: str


@cache
def _extract_principal() -> Column:
    return read_json(
        col("configuration"),
        lambda config: config["principal"]["provider_uri"].string(),
    )


def with_principal(jobs: DataFrame) -> DataFrame:
    """Add the `principal` ARN that ran each import and its `account`, which is null if the ARN is too short."""
    return jobs.withColumn("principal", _extract_principal()).withColumn(
        "account", get(split("principal", ":"), 4)
    )


def _with_provider(jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the `provider` name and a `complete` flag, true for finished jobs with a known provider."""
    provider_lookup = providers.select(
        col("id").alias("provider_id"), col("name").alias("provider")
    )
    return (
        jobs.join(
            provider_lookup, col("provider_account_id") == col("provider_id"), "left"
        )
        .withColumn(
            "complete", col("end_date").isNotNull() & col("provider_id").isNotNull()
        )
        .drop("provider_id")
    )


def _filter_completed_jobs(jobs: DataFrame, providers: DataFrame) -> DataFrame:
    return _with_provider(jobs, providers).filter("complete").drop("complete")


def get_completed_imports(jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the completed import jobs with their `provider`, `principal` and `account`."""
    return with_principal(_filter_completed_jobs(jobs, providers))


def get_latest_import(jobs: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the latest row of `get_completed_imports`, or an empty DataFrame if there is none.

    Later sort keys are only evaluated to break ties, so very few configurations are parsed.
    """
    sort_keys = (
        desc("end_date"),
        asc_nulls_last("provider"),
        _extract_principal().asc_nulls_last(),
        "id",
    )
    return with_principal(
        _filter_completed_jobs(jobs, providers).orderBy(*sort_keys).limit(1)
    )


def describe_latest_import(
    jobs: DataFrame,
    providers: DataFrame,
    generated_at: datetime | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Return report metadata for the latest import, with time labels in `time_zone`. `generated_at` defaults to now."""
    generated_at = generated_at or datetime.now(timezone.utc)
    return get_latest_import(jobs, providers).select(
        col("end_date").alias("imported"),
        lit(generated_at).alias("generated"),
        "account",
        organization_label(col("provider")).alias("organization"),
        time_label(col("end_date"), time_zone).alias("imported_label"),
        time_label(lit(generated_at), time_zone).alias("generated_label"),
    )


def require_metadata(metadata: DataFrame) -> ReportMetadata:
    """Collect the row from `describe_latest_import`, raising `NoImportError` if it is missing or has no account."""
    rows = metadata.collect()
    if not rows:
        raise NoImportError(
            "No import has finished under a known provider account, so there is nothing to audit"
        )
    (latest,) = rows
    if latest.account is None:
        raise NoImportError(
            f"The import that finished on {latest.imported_label} has no usable principal ARN"
        )
    return ReportMetadata(
        **{field.name: latest[field.name] for field in fields(ReportMetadata)}
    )


def compute_import_coverage(
    jobs: DataFrame, providers: DataFrame, members: DataFrame, stale_after: timedelta
) -> DataFrame:
    """Return one row per imported or member account with its job counts, last import time and freshness."""
    is_complete = col("complete")
    newest_first = struct(
        -unix_micros("end_date"), col("provider").isNull(), "provider"
    )
    latest_import = min_by(
        struct("end_date", "provider"), when(is_complete, newest_first)
    )
    import_stats = materialize(
        _with_provider(with_principal(jobs), providers)
        .filter(col("account") != "")
        .groupBy(col("account").alias("account_id"))
        .agg(
            count("*").alias("jobs"),
            count_if(is_complete).alias("complete_jobs"),
            latest_import["end_date"].alias("last_import"),
            organization_label(latest_import["provider"]).alias("organization"),
        )
    )
    age_micros = micros_between(
        "last_import", import_stats.agg(F.max("last_import")).scalar()
    )
    freshness = (
        when(age_micros > micros(stale_after), "stale")
        .when(col("complete_jobs") > 0, "fresh")
        .otherwise("never")
    )
    return (
        get_member_accounts(members)
        .withColumn("in_org", lit(True))
        .join(import_stats, "account_id", "full")
        .fillna({"in_org": False, "jobs": 0, "complete_jobs": 0})
        .withColumn("freshness", freshness)
    )
