"""Streaming jobs that ingest crawl records and sessionize them into crawl runs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
)

from grantlens.functions.times import micros, micros_between, period_start
from grantlens.operators.crawl import was_read, with_destination
from grantlens.scale.execution import run_concurrently, materialize
from grantlens.sources.schemas import CRAWL_RECORDS
from grantlens.storage.store import Store
from grantlens.streaming.feed import DEFAULT_TRIGGER, TriggerConfig, run_feed_stream
from grantlens.streaming.tables import (
    AggregatingTable,
    create_daily_log,
    exclude_logged_records,
)

SESSION_GAP = timedelta(minutes=30)


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each account's activity spans that are at most `SESSION_GAP` apart into sessions.

    Spans that start in the same `SESSION_GAP`-sized time bucket always share a session, so they are
    pre-aggregated map-side. The window function then sees one row per bucket, even for skewed accounts.
    """

    def aggregate_spans(df: DataFrame, session_key: Column) -> DataFrame:
        return (
            df.withColumn("session", session_key)
            .groupBy("account_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("records").alias("records"),
                F.sum("failed_records").alias("failed_records"),
                F.max("last_received").alias("last_received"),
            )
            .drop("session")
        )

    account_window = Window.partitionBy("account_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(previous_end, "session_start") > micros(SESSION_GAP)
    buckets_df = aggregate_spans(
        spans, period_start("session_start", SESSION_GAP)
    ).withColumn("after_pause", exceeds_gap)
    return aggregate_spans(buckets_df, count_if("after_pause").over(account_window))


LANDED_RECORDS = create_daily_log(CRAWL_RECORDS, "received", within=["destination"])
SESSIONIZED_RECORDS = create_daily_log("records_in_sessions", "received")
SESSIONS = AggregatingTable("sessions", merge_sessions)


def _ingest_batch(batch: DataFrame, store: Store) -> None:
    LANDED_RECORDS.add(
        store,
        with_destination(
            exclude_logged_records(batch, batch, store, LANDED_RECORDS).distinct()
        ),
    )


def stream_crawl_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate records, route them to the valid or quarantine table, and return daily counts of stored records.

    The two tables are the `destination=valid` and `destination=quarantine` partitions of the stored feed.
    """
    store = run_feed_stream(
        spark, "stream_crawl_ingest", data_dir, output_dir, _ingest_batch, pace
    )
    return (
        store.read(LANDED_RECORDS.name)
        .groupBy("received_day", "verdict")
        .agg(
            count("*").alias("records"),
            count_distinct("account_id").alias("accounts"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        )
    )


def _update_sessions(batch: DataFrame, store: Store) -> None:
    timestamped_df = batch.filter(col("observed_at").isNotNull()).select(
        "record_id",
        "received_at",
        "account_id",
        "observed_at",
        (~was_read()).cast("long").alias("failed_records"),
    )
    records_df = materialize(
        exclude_logged_records(
            timestamped_df.distinct(), batch, store, SESSIONIZED_RECORDS
        )
    )
    spans = records_df.select(
        "account_id",
        col("observed_at").alias("session_start"),
        col("observed_at").alias("session_end"),
        lit(1).alias("records"),
        "failed_records",
        col("received_at").alias("last_received"),
    )
    run_concurrently(
        store.spark,
        partial(
            SESSIONIZED_RECORDS.add,
            store,
            records_df.select("record_id", "received_at"),
        ),
        partial(SESSIONS.add, store, spans),
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Sessionize each account's records into crawl runs and count the failed, unaudited readings in each."""
    return SESSIONS.read(
        run_feed_stream(
            spark, "stream_crawl_sessions", data_dir, output_dir, _update_sessions, pace
        )
    )
