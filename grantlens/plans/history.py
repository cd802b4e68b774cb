"""Jobs that use the crawl feed to track exposure changes that a single snapshot cannot show."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, trunc

from grantlens.functions.times import utc_date
from grantlens.operators import history, register
from grantlens.operators.crawl import (
    flatten_readings,
    newest_readings,
    readings,
    valid_grants,
)
from grantlens.operators.ownership import with_relation
from grantlens.scale.frequency import hot_keys
from grantlens.scale.timelines import Timeline
from grantlens.sources.files import read_crawl
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import Store, open_output
from grantlens.streaming.feed import DEFAULT_TRIGGER, TriggerConfig, run_feed_stream
from grantlens.streaming.tables import AggregatingTable

INCIDENT_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)
HISTORY = "history"
REGISTER = AggregatingTable("register", register.merge_entries)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(read_crawl(spark, data_dir), read_snapshot(spark, data_dir).members)


def _analyze_per_uri(
    feed: DataFrame,
    records: DataFrame,
    analyze: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply `analyze` to `records` per URI, detecting hot keys in the raw `feed` to avoid parsing."""
    return history.analyze_timelines(records, hot_keys(feed, "uri"), analyze)


def _load_public_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_crawl(spark, data_dir)
    return _analyze_per_uri(feed, valid_grants(feed), history.public_episodes)


def crawl_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid crawl record and list its grants and external grantees."""
    return flatten_readings(_load_readings(spark, data_dir)).drop("received_at")


def exposure_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each resource's access history as versions with validity intervals (SCD Type 2)."""
    versions = _analyze_per_uri(
        read_crawl(spark, data_dir), _load_readings(spark, data_dir), history.versions
    )
    with open_output(spark, output_dir, "exposure_history") as output:
        output.replace(HISTORY, versions)
    return output.read(HISTORY)


def exposure_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = INCIDENT_TIME
) -> DataFrame:
    """Return point-in-time exposure at `as_of`, showing what was unknown then due to late-arriving records."""
    return history.exposure_as_of(_load_readings(spark, data_dir), as_of)


def crawl_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources the crawler can no longer read, whose findings reflect only their last known state."""
    feed = read_crawl(spark, data_dir)
    return history.find_lockouts(
        feed, newest_readings(feed, read_snapshot(spark, data_dir).members)
    )


def daily_exposure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day resource counts per access class and service, with the day-over-day change."""
    return history.compute_daily_trend(_load_readings(spark, data_dir))


def grant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grantees added to or removed from each resource between consecutive readings."""
    feed = read_crawl(spark, data_dir)
    changes = _analyze_per_uri(
        feed, valid_grants(feed).distinct(), history.grant_changes
    )
    members = read_snapshot(spark, data_dir).members
    return with_relation(changes, members, grantee="grantee", owner="account_id").drop(
        "account_id"
    )


def transient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources whose public access was granted and then revoked at least once."""
    return history.find_transient_exposure(_load_public_episodes(spark, data_dir))


def time_to_remediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time taken to remediate public exposure per service."""
    return history.compute_time_to_remediate(_load_public_episodes(spark, data_dir))


def upsert_load(store: Store, batch: DataFrame, members: DataFrame) -> None:
    """Audit a batch of crawl records and add the results to the register without rewriting existing entries."""
    REGISTER.add(store, register.build_register_entries(readings(batch, members)))


def findings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Upsert the feed in monthly batches into a register of open, resolved and clean resources.

    Subsequent runs with the same output directory read only new files, regardless of the months they cover.
    """
    members = read_snapshot(spark, data_dir).members
    received_at = col("received_at")
    month = trunc(utc_date(received_at), "month")

    def process_batch(records: DataFrame, store: Store) -> None:
        months = sorted(
            records.select(month, add_months(month, 1)).distinct().collect()
        )
        batches = [
            records.filter(
                (received_at >= _utc_midnight(start))
                & (received_at < _utc_midnight(end))
            )
            for start, end in months
        ]
        for batch in batches or [records]:
            upsert_load(store, batch, members)

    return REGISTER.read(
        run_feed_stream(
            spark, "findings_upsert", data_dir, output_dir, process_batch, pace
        )
    )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min, timezone.utc)
