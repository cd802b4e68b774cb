"""Streaming jobs that detect external grants absent from the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, struct, window

from grantlens.model import Relation
from grantlens.operators.crawl import TIME_ORDER, get_earliest_records, valid_grants
from grantlens.operators.documents import parse_documents
from grantlens.operators.inventory import get_grants_with_owner
from grantlens.operators.ownership import with_relation
from grantlens.scale.execution import materialize, materialize_as_parquet
from grantlens.scale.joins import lookup
from grantlens.sources.snapshot import Snapshot, read_snapshot
from grantlens.storage.store import Store
from grantlens.streaming.feed import DEFAULT_TRIGGER, TriggerConfig, run_feed_stream
from grantlens.streaming.tables import (
    BUCKET,
    AggregatingTable,
    UpsertTable,
    bucket_by_key,
    in_buckets_of,
)

PAIR_KEY = ("owner_account", "outsider")


def _get_earliest_sightings(sightings: DataFrame) -> DataFrame:
    return get_earliest_records(sightings, *PAIR_KEY, "uri")


PAIR_SIGHTINGS = AggregatingTable(
    "pair_sightings", _get_earliest_sightings, found_by=PAIR_KEY
)
NEW_PAIRS = UpsertTable("new_pairs", key=PAIR_KEY, found_by=PAIR_KEY)
GRANT_SIGHTINGS = AggregatingTable(
    "grant_sightings", _get_earliest_sightings, found_by=PAIR_KEY
)
BURSTS = UpsertTable("bursts", key=["window_start", *PAIR_KEY], found_by=PAIR_KEY)


def _load_known_grants(snapshot: Snapshot, *key: str) -> DataFrame:
    """Return the distinct `key` values of the snapshot's grants, bucketed and materialized once for all batches."""
    grants_df = get_grants_with_owner(snapshot.resources, *parse_documents(snapshot))
    known_df = (
        grants_df.withColumnsRenamed({"arn": "uri", "account_id": "outsider"})
        .select(*key)
        .distinct()
    )
    return materialize_as_parquet(bucket_by_key(known_df, key))


def _find_unknown_outsiders(
    batch: DataFrame, members: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Return one row per valid record and external grantee that has no match in `known_df`."""
    grants_df = valid_grants(batch).select(
        col("account_id").alias("owner_account"),
        explode("grants").alias("outsider"),
        "uri",
        "service",
        *TIME_ORDER,
    )
    external_df = with_relation(grants_df, members, grantee="outsider").filter(
        col("relation") == Relation.EXTERNAL
    )
    external_df = materialize(external_df.drop("relation"))
    join_keys = known_df.drop(BUCKET).columns
    return lookup(
        external_df, in_buckets_of(external_df, known_df, join_keys), join_keys, "anti"
    )


def stream_new_external_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """List owner and external account pairs new since the snapshot, with first occurrence and resource count."""
    snapshot = read_snapshot(spark, data_dir)
    known_df = _load_known_grants(snapshot, *PAIR_KEY)

    def update_pairs(batch: DataFrame, store: Store) -> None:
        incoming_df = _find_unknown_outsiders(batch, snapshot.members, known_df)
        affected_keys_df, sightings = PAIR_SIGHTINGS.add_and_reread(
            store, incoming_df, PAIR_KEY
        )
        earliest = F.min(struct(*TIME_ORDER, "uri"))
        pairs_df = sightings.groupBy(*PAIR_KEY).agg(
            earliest["observed_at"].alias("first_seen"),
            earliest["record_id"].alias("first_record_id"),
            earliest["uri"].alias("first_uri"),
            count("*").alias("resources"),
        )
        NEW_PAIRS.replace_groups(store, affected_keys_df, pairs_df)

    return NEW_PAIRS.read(
        run_feed_stream(
            spark,
            "stream_new_external_accounts",
            data_dir,
            output_dir,
            update_pairs,
            pace,
        )
    )


def stream_backdoor_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    min_resources: int = 5,
    min_services: int = 3,
) -> DataFrame:
    """Alert when an external account gains access to many of an owner's resources, across services, within an hour."""
    snapshot = read_snapshot(spark, data_dir)
    known_df = _load_known_grants(snapshot, "uri", "outsider")

    def update_bursts(batch: DataFrame, store: Store) -> None:
        incoming_df = _find_unknown_outsiders(batch, snapshot.members, known_df).filter(
            col("outsider") != ""
        )
        affected_keys_df, sightings = GRANT_SIGHTINGS.add_and_reread(
            store, incoming_df, PAIR_KEY
        )
        bursts_df = (
            sightings.groupBy(
                window("observed_at", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
                *PAIR_KEY,
            )
            .agg(
                count("*").alias("resources"),
                count_distinct("service").alias("services"),
            )
            .filter(
                (col("resources") >= min_resources) & (col("services") >= min_services)
            )
        )
        BURSTS.replace_groups(store, affected_keys_df, bursts_df)

    return BURSTS.read(
        run_feed_stream(
            spark, "stream_backdoor_bursts", data_dir, output_dir, update_bursts, pace
        )
    )
