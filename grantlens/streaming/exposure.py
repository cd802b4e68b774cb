"""Streaming jobs that maintain current exposure findings and hourly exposure counts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantlens.functions.access import CLASS_COUNTS
from grantlens.functions.times import micros, micros_between, period_start
from grantlens.model import Access
from grantlens.operators.crawl import (
    flatten_readings,
    get_latest_records,
    newest_readings,
    readings,
)
from grantlens.scale.execution import run_concurrently, materialize
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import Store
from grantlens.streaming.feed import DEFAULT_TRIGGER, TriggerConfig, run_feed_stream
from grantlens.streaming.tables import (
    AggregatingTable,
    create_daily_log,
    exclude_logged_records,
)

WINDOW_DURATION = timedelta(hours=1)
LATENESS_THRESHOLD = timedelta(hours=24)
WINDOW_COUNT_CLASSES = {**CLASS_COUNTS, "none_count": Access.NONE}


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*WINDOW_COUNT_CLASSES, "late_count"))
    return counts.groupBy("window_start", "service").agg(*sums)


LATEST_READINGS = AggregatingTable(
    "latest_readings", lambda df: get_latest_records(df, "uri")
)
WINDOWED_RECORDS = create_daily_log("records_in_windows", "received")
WINDOW_COUNTS = AggregatingTable("window_counts", _sum_counts)


def get_current_findings(store: Store) -> DataFrame:
    """Return the findings from the output of `stream_current_exposure`.

    A reading that grants no access is filtered out here but stays stored as a tombstone, so an
    older reading that arrives late cannot restore the finding.
    """
    return flatten_readings(
        LATEST_READINGS.read(store).filter(col("access") != Access.NONE)
    )


def stream_current_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Keep one live finding per resource, from its newest reading; it goes once that grants nothing."""
    members = read_snapshot(spark, data_dir).members
    columns = (
        "uri",
        "record_id",
        "account_id",
        "service",
        "observed_at",
        "grants",
        "outsiders",
        "access",
    )

    def upsert_readings(batch: DataFrame, store: Store) -> None:
        LATEST_READINGS.add_folded(
            store, newest_readings(batch, members).select(*columns)
        )

    return get_current_findings(
        run_feed_stream(
            spark,
            "stream_current_exposure",
            data_dir,
            output_dir,
            upsert_readings,
            pace,
        )
    )


def _to_window_counts(records_df: DataFrame) -> DataFrame:
    """Map each reading to its window and service, with a 0/1 indicator for each count column."""
    is_late = micros_between("observed_at", "received_at") > micros(LATENESS_THRESHOLD)
    flags = {
        name: ~is_late & (col("access") == access)
        for name, access in WINDOW_COUNT_CLASSES.items()
    }
    indicators = (
        flag.cast("long").alias(name)
        for name, flag in {**flags, "late_count": is_late}.items()
    )
    return records_df.select(
        period_start("observed_at", WINDOW_DURATION).alias("window_start"),
        "service",
        *indicators,
    )


def stream_exposure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count readings by hour, service and access class for a dashboard; those over a day late count separately."""
    members = read_snapshot(spark, data_dir).members

    def update_counts(batch: DataFrame, store: Store) -> None:
        classified_df = readings(batch, members).select(
            "record_id", "received_at", "observed_at", "service", "access"
        )
        records_df = materialize(
            exclude_logged_records(classified_df, batch, store, WINDOWED_RECORDS)
        )
        run_concurrently(
            spark,
            partial(
                WINDOWED_RECORDS.add,
                store,
                records_df.select("record_id", "received_at"),
            ),
            partial(WINDOW_COUNTS.add, store, _to_window_counts(records_df)),
        )

    return WINDOW_COUNTS.read(
        run_feed_stream(
            spark, "stream_exposure_windows", data_dir, output_dir, update_counts, pace
        )
    )
