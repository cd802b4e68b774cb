"""Streaming alerts for resources whose exposure has increased.

Whether a reading triggers an alert depends on the previous one, and a late reading can fall anywhere
in a resource's history. All readings are therefore retained: the latest per resource in one table,
and the rest in a log partitioned by the day they were superseded. A batch needs nothing superseded
before its earliest record, so the lookback is bounded by how late the batch is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from grantlens.functions.access import is_exposed, severity
from grantlens.functions.labels import format_list
from grantlens.functions.times import utc_date
from grantlens.operators.crawl import get_latest_records, readings
from grantlens.operators.history import analyze_timelines
from grantlens.scale.execution import run_concurrently, materialize, union_all
from grantlens.scale.frequency import hot_keys
from grantlens.scale.joins import lookup
from grantlens.scale.timelines import Timeline
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import Store
from grantlens.streaming.feed import DEFAULT_TRIGGER, TriggerConfig, run_feed_stream
from grantlens.streaming.tables import AggregatingTable, UpsertTable, create_daily_log

IDENTITY_COLUMNS = ("record_id", "uri", "account_id", "observed_at")
ALERT_READING_COLUMNS = (*IDENTITY_COLUMNS, "access", "outsiders")

LATEST_READINGS = AggregatingTable(
    "newest_readings", lambda df: get_latest_records(df, "uri"), found_by=["uri"]
)
SUPERSEDED_READINGS = create_daily_log("superseded_readings", "superseded")
ALERTS = UpsertTable("alerts", key=["record_id"])


def _with_stored_neighbours(incoming_df: DataFrame, store: Store) -> DataFrame:
    """Union incoming readings with stored ones that may be adjacent in time; `is_new` flags those not yet stored."""
    (earliest_day,) = incoming_df.agg(F.min(utc_date("observed_at"))).first()
    recent_df = (
        store.read(SUPERSEDED_READINGS.name)
        .filter(col("superseded_day") >= earliest_day)
        .select(*ALERT_READING_COLUMNS)
    )
    uris_df = incoming_df.select("uri").distinct()
    stored_df = union_all(
        [
            LATEST_READINGS.read(store, uris_df),
            lookup(recent_df, uris_df, "uri", "semi"),
        ]
    )
    combined_df = incoming_df.unionByName(stored_df.withColumn("is_new", lit(False)))
    return combined_df.groupBy(*ALERT_READING_COLUMNS).agg(
        bool_and("is_new").alias("is_new")
    )


def _get_affected_timelines(
    members: DataFrame, batch: DataFrame, store: Store
) -> DataFrame:
    """Return the batch's readings and the surrounding stored ones, with `previous` and `next` columns."""
    outsiders = format_list("outsiders").alias("outsiders")
    is_new = lit(True).alias("is_new")
    readings_df = materialize(
        readings(batch, members).select(*IDENTITY_COLUMNS, "access", outsiders, is_new)
    )
    if store.has(LATEST_READINGS.name):
        readings_df = materialize(_with_stored_neighbours(readings_df, store))

    def add_neighbours(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_neighbours(df, "observed_at", "access", "is_new")

    return materialize(
        analyze_timelines(readings_df, hot_keys(readings_df, "uri"), add_neighbours)
    )


def _revise_alerts(members: DataFrame, batch: DataFrame, store: Store) -> None:
    timeline_df = _get_affected_timelines(members, batch, store)
    access = col("access")
    previous_access = col("previous.access")
    is_new = col("is_new")
    should_alert = is_exposed(access) & (
        previous_access.isNull() | (severity(access) < severity(previous_access))
    )
    changes_df = timeline_df.filter(
        when(is_new, should_alert).otherwise(col("previous.is_new"))
    ).select(
        *IDENTITY_COLUMNS,
        previous_access.alias("previous_access"),
        "access",
        "outsiders",
        should_alert.alias("stands"),
    )
    superseded_df = timeline_df.filter(
        col("next").isNotNull() & (is_new | col("next.is_new"))
    )
    run_concurrently(
        store.spark,
        partial(ALERTS.revise, store, changes_df),
        partial(
            LATEST_READINGS.add_folded,
            store,
            timeline_df.filter(col("next").isNull() & is_new).select(
                *ALERT_READING_COLUMNS
            ),
        ),
        partial(
            SUPERSEDED_READINGS.add,
            store,
            superseded_df.select(
                *ALERT_READING_COLUMNS, col("next.observed_at").alias("superseded_at")
            ),
        ),
    )


def stream_exposure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Alert on each reading that increases a resource's exposure. Late readings update or retract alerts."""
    process_batch = partial(_revise_alerts, read_snapshot(spark, data_dir).members)
    return ALERTS.read(
        run_feed_stream(
            spark, "stream_exposure_alerts", data_dir, output_dir, process_batch, pace
        )
    )
