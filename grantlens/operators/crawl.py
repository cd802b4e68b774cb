"""Validate raw crawl records and convert the valid ones into readings with an access class."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode_outer,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from grantlens.functions.access import access_from_severity, grant_severity
from grantlens.functions.evaluation_order import pushdown_barrier
from grantlens.functions.json_values import read_json
from grantlens.functions.labels import format_list
from grantlens.functions.resources import has_share_list, in_catalog
from grantlens.functions.share_lists import share_grantees
from grantlens.functions.statements import policy_grantees
from grantlens.model import Outcome, Relation
from grantlens.operators.ownership import with_relation
from grantlens.scale.execution import sort_prefix

VALID = "valid"
NOT_READ = "not_read"
UNREADABLE = "unreadable"
QUARANTINED = "quarantine"

# These columns define event-time order, regardless of when a record arrives.
TIME_ORDER = ("observed_at", "record_id")
OBSERVATION_COLUMNS = (
    "record_id",
    "account_id",
    "uri",
    "service",
    "observed_at",
    "received_at",
)


def was_read() -> Column:
    """Return whether the crawl determined the resource's state. Never null."""
    return col("outcome").isin(*Outcome.READ).eqNullSafe(True)


def _has_document() -> Column:
    return (col("outcome") == Outcome.PRESENT) & col("payload").isNotNull()


@cache
def _verdict() -> Column:
    """Return a record's validation status. Requires the payload's `readable` flag column."""
    has_missing_field = (
        concat("uri", "service", "provider_type").isNull() | col("observed_at").isNull()
    )
    return (
        when(has_missing_field, "missing_field")
        .when(~was_read(), NOT_READ)
        .when(~in_catalog(), "out_of_scope")
        .when(_has_document() & ~col("readable"), UNREADABLE)
        .otherwise(VALID)
    )


@cache
def _has_expected_shape() -> Column:
    is_expected_type = read_json(
        col("payload"),
        lambda payload: when(has_share_list(), payload.is_array()).otherwise(
            payload.is_object()
        ),
    )
    return is_expected_type.eqNullSafe(True)


def with_verdict(feed: DataFrame) -> DataFrame:
    """Add a `verdict` column containing 'valid' or the record's first validation failure."""
    return (
        feed.withColumn("readable", pushdown_barrier(_has_expected_shape()))
        .withColumn("verdict", _verdict())
        .drop("readable")
    )


def with_destination(feed: DataFrame) -> DataFrame:
    """Add `verdict` and `destination` ('valid' or 'quarantine') so a single write can partition the records."""
    destination = when(col("verdict") == VALID, VALID).otherwise(QUARANTINED)
    return with_verdict(feed).withColumn("destination", destination)


def valid_grants(feed: DataFrame) -> DataFrame:
    """Return valid records with the payload replaced by its distinct `grants`. Duplicate records are kept."""
    distinct_share_grantees = array_distinct(share_grantees("payload"))
    grantees = when(has_share_list(), distinct_share_grantees).otherwise(
        policy_grantees("payload")
    )
    return (
        feed.withColumn(
            "grants",
            pushdown_barrier(when(_has_document(), grantees).otherwise(array())),
        )
        .withColumn("readable", col("grants").isNotNull())
        .filter(_verdict() == VALID)
        .select(*OBSERVATION_COLUMNS, "grants")
    )


def readings(feed: DataFrame, members: DataFrame) -> DataFrame:
    """Return deduplicated valid records with sorted `grants`, external grantees (`outsiders`) and `access`."""
    return _classify_grants(valid_grants(feed), members)


def newest_readings(feed: DataFrame, members: DataFrame) -> DataFrame:
    """Return the latest reading for each URI. Older records are dropped before grants are classified."""
    return _classify_grants(get_latest_records(valid_grants(feed), "uri"), members)


def _classify_grants(records: DataFrame, members: DataFrame) -> DataFrame:
    """Convert the output of `valid_grants` into readings.

    A single shuffle aggregates each record's classified grants and deduplicates redelivered records.
    """
    grants = records.select(
        *OBSERVATION_COLUMNS, explode_outer("grants").alias("grantee")
    )
    external_grantee = when(col("relation") == Relation.EXTERNAL, col("grantee"))
    return (
        with_relation(grants, members, grantee="grantee", owner="account_id")
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(
            sort_array(collect_set("grantee")).alias("grants"),
            sort_array(collect_set(external_grantee)).alias("outsiders"),
            access_from_severity(
                F.min(grant_severity(col("relation"), has_share_list()))
            ).alias("access"),
        )
    )


def flatten_readings(df: DataFrame) -> DataFrame:
    """Format the `grants` and `outsiders` arrays as strings."""
    return df.withColumns(
        {"grants": format_list("grants"), "outsiders": format_list("outsiders")}
    )


def latest_struct(*columns: str, among: Column | None = None) -> Column:
    """Aggregate to a struct of `columns` from the latest record, by event time, that satisfies `among`."""
    sort_key = struct(*TIME_ORDER)
    return max_by(
        struct(*columns), sort_key if among is None else when(among, sort_key)
    )


def get_latest_records(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the latest record per key by event time. Each task shuffles only its own latest record per key."""
    return _select_record_per_key(records, keys, latest_struct(*records.columns))


def get_earliest_records(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the earliest record per key by event time."""
    return _select_record_per_key(
        records, keys, min_by(struct(*records.columns), struct(*TIME_ORDER))
    )


def _select_record_per_key(
    records: DataFrame, keys: Sequence[Column | str], agg_expr: Column
) -> DataFrame:
    return (
        records.groupBy(sort_prefix(*keys), *keys)
        .agg(agg_expr.alias("record"))
        .select("record.*")
    )
