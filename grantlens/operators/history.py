"""Analyze exposure history from each resource's readings in event-time order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    explode,
    floor,
    inline,
    lead,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from grantlens.functions.access import is_exposed
from grantlens.functions.labels import format_list
from grantlens.functions.resources import in_catalog
from grantlens.functions.times import micros, micros_between, utc_date
from grantlens.model import ANYONE, Access
from grantlens.operators.crawl import (
    NOT_READ,
    TIME_ORDER,
    UNREADABLE,
    latest_struct,
    with_verdict,
)
from grantlens.scale.execution import materialize, sort_prefix
from grantlens.scale.joins import lookup
from grantlens.scale.timelines import SlicedTimeline, Timeline, with_even_slices

FLAPPING_EPISODES = 3
URI_KEYS = ("uri_hash", "uri")


def _with_uri_hash(records: DataFrame) -> DataFrame:
    return records.withColumn("uri_hash", sort_prefix("uri"))


def analyze_timelines(
    records: DataFrame,
    hot_uris: Sequence[str],
    analysis: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Run `analysis` over each URI's records in event-time order. It must be insensitive to duplicate records.

    Non-skewed URIs need a single shuffle. Records for `hot_uris` are split into evenly sized slices,
    which adds shuffles but distributes them across many tasks. Both paths produce the same result.
    """
    records = _with_uri_hash(records)
    timeline = Timeline(URI_KEYS, TIME_ORDER)
    if not hot_uris:
        return analysis(records, timeline)
    is_hot = col("uri").isin(*hot_uris)
    hot_records = with_even_slices(
        records.filter(is_hot).distinct(), [*URI_KEYS, *TIME_ORDER], "slice"
    )
    sliced_timeline = SlicedTimeline(URI_KEYS, TIME_ORDER, col("slice"))
    return analysis(records.filter(~is_hot), timeline).unionByName(
        analysis(hot_records, sliced_timeline).drop("slice")
    )


def versions(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Collapse consecutive readings with the same access and grants into SCD Type 2 rows with validity intervals."""
    state_cols = ("access", "grants")
    windowed_readings = timeline.with_neighbours(readings, "observed_at", *state_cols)
    starts_version = ~struct(*state_cols).eqNullSafe(
        struct(*(f"previous.{name}" for name in state_cols))
    )
    return (
        timeline.with_running_total(
            windowed_readings, "version_no", starts_version.cast("long")
        )
        .groupBy(
            *URI_KEYS, "version_no", "access", format_list("grants").alias("grants")
        )
        .agg(
            F.min("observed_at").alias("valid_from"),
            when(count("next") == count("*"), F.max("next.observed_at")).alias(
                "valid_to"
            ),
            count("*").alias("records"),
        )
        .select("uri", "version_no", "valid_from", "valid_to", *state_cols, "records")
    )


def grant_changes(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per `grantee` added or removed since the previous record."""

    def diff_grants(change_type: str, left_col: str, right_col: str) -> Column:
        return transform(
            array_except(left_col, right_col),
            lambda grantee: struct(
                grantee.alias("grantee"), lit(change_type).alias("change_type")
            ),
        )

    changes = concat(
        diff_grants("added", "grants", "previous.grants"),
        diff_grants("removed", "previous.grants", "grants"),
    )
    return timeline.with_neighbours(readings, "record_id", "grants").select(
        "record_id",
        col("previous.record_id").alias("previous_record_id"),
        "uri",
        "account_id",
        "observed_at",
        inline(changes),
    )


def public_episodes(records: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per interval in which a URI was public, with `opened`, `closed` and the duration in `seconds`."""
    flagged_records = records.withColumn("public", array_contains("grants", ANYONE))
    transitions = timeline.with_neighbours(flagged_records, "public").filter(
        ~col("public").eqNullSafe(col("previous.public"))
    )
    duration_micros = micros_between("observed_at", "next.observed_at")
    return (
        timeline.with_neighbours(
            transitions.select(*flagged_records.columns), "observed_at"
        )
        .filter("public")
        .select(
            *URI_KEYS,
            "service",
            col("observed_at").alias("opened"),
            col("next.observed_at").alias("closed"),
            floor(duration_micros / micros(timedelta(seconds=1))).alias("seconds"),
        )
    )


def find_transient_exposure(episodes: DataFrame) -> DataFrame:
    """Return the count and total duration of closed episodes, and the current public status, per URI that has any."""
    return (
        episodes.groupBy(*URI_KEYS)
        .agg(
            count("closed").alias("closed_episodes"),
            F.sum("seconds").alias("public_seconds"),
            F.min("opened").alias("first_opened"),
            F.max("closed").alias("last_closed"),
            bool_or(col("closed").isNull()).alias("public_now"),
            (count("*") >= FLAPPING_EPISODES).alias("flapping"),
        )
        .filter(col("closed_episodes") > 0)
        .drop("uri_hash")
    )


def compute_time_to_remediate(episodes: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration of closed episodes per service.

    Percentiles come from a cumulative histogram, so no single task holds all of a service's episodes.
    """
    seconds = col("seconds")
    episode_count = col("episodes")
    histogram = materialize(
        episodes.groupBy("service", "seconds").agg(count("*").alias("episodes"))
    )
    closed_count = when(seconds.isNotNull(), episode_count).otherwise(0)
    totals = histogram.groupBy("service").agg(
        F.sum(closed_count).alias("closed_episodes")
    )
    hour_bucket = coalesce(floor(seconds / timedelta(hours=1).total_seconds()), lit(-1))
    cumulative = SlicedTimeline(
        ["service"], ["seconds"], hour_bucket
    ).with_running_total(histogram, "reached", closed_count)

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("closed_episodes") * percent, seconds)
        )

    return (
        lookup(cumulative, totals, "service")
        .groupBy("service", "closed_episodes")
        .agg(
            F.sum(episode_count - closed_count).alias("open_episodes"),
            try_divide(
                F.sum(seconds.cast("double") * episode_count), "closed_episodes"
            ).alias("mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def exposure_as_of(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each URI's actual state at `as_of` and the state known from records received by then."""
    known_exposed = is_exposed(col("known.access")).eqNullSafe(True)
    return (
        readings.filter(col("observed_at") <= as_of)
        .groupBy(sort_prefix("uri"), "uri")
        .agg(
            latest_struct("record_id", "access", "outsiders").alias("actual"),
            latest_struct(
                "record_id", "access", among=col("received_at") <= as_of
            ).alias("known"),
        )
        .select(
            "uri",
            "actual.record_id",
            "actual.access",
            format_list("actual.outsiders").alias("outsiders"),
            col("known.record_id").alias("known_record_id"),
            col("known.access").alias("known_access"),
            (is_exposed(col("actual.access")) & ~known_exposed).alias("blind_spot"),
        )
    )


def find_lockouts(feed: DataFrame, latest_readings: DataFrame) -> DataFrame:
    """Return URIs whose crawls have all failed since their latest reading, if any, with the last known access class.

    Refused reads and malformed payloads both count. Unsupported types are skipped, as they have no finding to go stale.
    """
    failed_records = with_verdict(feed.filter(in_catalog())).filter(
        col("verdict").isin(NOT_READ, UNREADABLE)
    )
    distinct_failures = failed_records.select("uri", *TIME_ORDER).distinct()
    last_successful_reads = latest_readings.select(
        "uri", struct(*TIME_ORDER).alias("last"), col("access").alias("last_access")
    )
    return (
        lookup(distinct_failures, last_successful_reads, "uri", "left")
        .filter(col("last").isNull() | (struct(*TIME_ORDER) > col("last")))
        .groupBy("uri", col("last.observed_at").alias("last_read"), "last_access")
        .agg(
            F.min("observed_at").alias("failing_since"),
            count("*").alias("failed_reads"),
        )
    )


def compute_daily_trend(readings: DataFrame) -> DataFrame:
    """Count `resources` per day, service and access class, forward-filling each resource's state.

    Instead of being exploded into one row per day, a URI emits +1 on the day it enters a class and -1
    on the day it leaves. Only the running totals are expanded over the date range. No window
    partition holds more than one row per day.
    """
    day = col("day")
    entry_delta = struct(day.alias("day"), lit(1).alias("step"))
    exit_delta = struct(col("until").alias("day"), lit(-1).alias("step"))
    daily_deltas = materialize(
        _with_uri_hash(readings)
        .groupBy(*URI_KEYS, utc_date("observed_at").alias("day"))
        .agg(latest_struct("service", "access").alias("state"))
        .withColumn("until", lead(day).over(Window.partitionBy(*URI_KEYS).orderBy(day)))
        .select("state.*", inline(array(entry_delta, exit_delta)))
        .filter(day.isNotNull())
        .groupBy("service", "access", "day")
        .agg(F.sum("step").alias("step"))
    )
    day_window = Window.partitionBy("service", "access").orderBy(day)
    valid_through = coalesce(
        date_sub("next_move", 1), daily_deltas.agg(F.max(day)).scalar()
    )
    return (
        daily_deltas.filter(col("access") != Access.NONE)
        .withColumns(
            {
                "resources": F.sum("step").over(day_window),
                "next_move": lead(day).over(day_window),
            }
        )
        .filter(col("resources") > 0)
        .withColumn("through", valid_through)
        .withColumn("report_day", explode(sequence(day, "through")))
        .withColumn(
            "day_change", when(col("report_day") == day, col("step")).otherwise(0)
        )
        .select("report_day", "service", "access", "resources", "day_change")
    )
