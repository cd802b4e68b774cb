"""Stored tables that micro-batches update by appending, so update cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from grantlens.functions.times import utc_date
from grantlens.scale.joins import lookup
from grantlens.storage.store import Store

# Number of similarly sized parts that are compacted into one.
FAN_IN = 8
# Compaction never shrinks a log, so limit how many times its rows are rewritten.
MAX_LOG_COMPACTIONS = 2

BUCKET, KEY_BUCKETS = "key_bucket", 1 << 16
# Above this many buckets, a filter would skip very few Parquet pages, so the scan is left unfiltered.
MAX_LOOKUP_BUCKETS = 1 << 10


@dataclass(frozen=True)
class AggregatingTable:
    """A merge-on-read table whose content is the aggregation `fold` applied to all rows ever added.

    `fold` must preserve the columns and give the same result however its input is pre-aggregated,
    as min, max and sum do. A part is compacted at most `max_merges` times.

    Rows are sorted by a hash bucket of the `found_by` columns, so looking up a few keys reads only
    the Parquet pages that contain those buckets.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    partition_by: Sequence[str] = ()
    max_merges: int = 20
    found_by: Sequence[str] = ()

    def read(self, store: Store, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the aggregated table, optionally restricted to rows that match `keys_df`."""
        df = store.read(self.name)
        if keys_df is not None:
            df = lookup(
                in_buckets_of(keys_df, df, self.found_by),
                keys_df.distinct(),
                keys_df.columns,
                "semi",
            )
        return (
            self.fold(df.drop(BUCKET))
            if len(store.parts(self.name)) > 1
            else df.drop(BUCKET)
        )

    def add(self, store: Store, df: DataFrame) -> None:
        self.add_folded(store, self.fold(df))

    def add_folded(self, store: Store, df: DataFrame) -> None:
        """Append rows that are already aggregated, skipping `fold` to avoid a shuffle."""
        self._compact(store)
        store.append(self.name, self._bucketed(df), self.partition_by)

    def add_and_reread(
        self, store: Store, df: DataFrame, group_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Add `df`, then return its `group_cols` keys and the table's current rows for those keys."""
        self.add(store, df)
        added_df = store.read(self.name, skip=-1).drop(BUCKET)
        affected_keys_df = added_df.select(*group_cols)
        return affected_keys_df, (
            self.read(store, affected_keys_df)
            if len(store.parts(self.name)) > 1
            else added_df
        )

    def _compact(self, store: Store) -> None:
        """Run tiered compaction on the newest parts, keeping the part count logarithmic in the number of appends."""
        counter_key = f"{self.name} additions"
        append_count = store.notes.get(counter_key, 0)
        store.notes[counter_key] = append_count + 1
        if append_count and append_count % FAN_IN == 0:
            parts_to_keep = _count_parts(append_count, self.max_merges) - 1
            compacted_df = self.fold(
                store.read(self.name, skip=parts_to_keep).drop(BUCKET)
            )
            store.replace(
                self.name,
                self._bucketed(compacted_df),
                self.partition_by,
                parts_to_keep,
            )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return bucket_by_key(df, self.found_by) if self.found_by else df


def bucket_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a hash bucket column for `key` and sort by it, ready for writing to Parquet."""
    return df.withColumn(BUCKET, _hash_bucket(key)).orderBy(BUCKET)


def in_buckets_of(keys_df: DataFrame, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prune `df` to rows whose `key` may match `keys_df`, by hash bucket. Rows without a bucket are always kept."""
    if BUCKET not in df.columns:
        return df
    lookup_buckets = (
        keys_df.select(_hash_bucket(key))
        .distinct()
        .limit(MAX_LOOKUP_BUCKETS + 1)
        .collect()
    )
    if len(lookup_buckets) > MAX_LOOKUP_BUCKETS:
        return df
    return df.filter(
        col(BUCKET).isin([bucket for (bucket,) in lookup_buckets])
        | col(BUCKET).isNull()
    )


def _hash_bucket(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(KEY_BUCKETS))


def _count_parts(append_count: int, max_merges: int) -> int:
    """Return the number of parts left after `append_count` appends and up to `max_merges` compaction levels."""
    merged_count, remainder = divmod(append_count, FAN_IN)
    return (
        remainder + _count_parts(merged_count, max_merges - 1)
        if max_merges
        else append_count
    )


class UpsertTable:
    """A result table whose rows can be updated or retracted by late records. `key` is the primary key."""

    def __init__(
        self, name: str, key: Sequence[str], found_by: Sequence[str] = ()
    ) -> None:
        self._key = key
        self._revisions = AggregatingTable(name, self._latest, found_by=found_by)

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*revisions_df.columns), struct("revision", "stands"))
        return revisions_df.groupBy(*self._key).agg(latest.alias("row")).select("row.*")

    def read(self, store: Store, keys_df: DataFrame | None = None) -> DataFrame:
        return (
            self._revisions.read(store, keys_df)
            .filter("stands")
            .drop("revision", "stands")
        )

    def revise(self, store: Store, changes_df: DataFrame) -> None:
        """Apply `changes_df`, which has one row per key: upsert rows where `stands` is true and retract the rest."""
        self._revisions.add_folded(store, _with_revision(changes_df, store))

    def replace_groups(self, store: Store, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows that match `keys_df` with `df`."""
        changes_df = df.withColumn("stands", lit(True))
        if store.has(self._revisions.name):
            tombstones_df = self.read(store, keys_df).withColumn("stands", lit(False))
            changes_df = self._latest(
                _with_revision(changes_df.unionByName(tombstones_df), store)
            )
        self.revise(store, changes_df)


def _with_revision(changes_df: DataFrame, store: Store) -> DataFrame:
    return changes_df.withColumn("revision", lit(store.version + 1))


def create_daily_log(
    name: str, event: str, within: Sequence[str] = ()
) -> AggregatingTable:
    """Create an append-only table partitioned by the `within` columns and then by event date.

    For example, the event 'received' derives the partition column `received_day` from `received_at`.
    """
    partition_cols = [*within, f"{event}_day"]

    def partition_by_day(df: DataFrame) -> DataFrame:
        return df.withColumn(f"{event}_day", utc_date(f"{event}_at")).hint(
            "rebalance", *partition_cols
        )

    return AggregatingTable(name, partition_by_day, partition_cols, MAX_LOG_COMPACTIONS)


def exclude_logged_records(
    records_df: DataFrame, batch: DataFrame, store: Store, log: AggregatingTable
) -> DataFrame:
    """Deduplicate `records_df`, derived from `batch`, against the daily `log` of received records.

    A redelivered record keeps its original `received_at` however late it arrives, so only the date
    partitions present in the batch are scanned.
    """
    if not store.has(log.name):
        return records_df
    days = [
        day for (day,) in batch.select(utc_date("received_at")).distinct().collect()
    ]
    return records_df.join(
        store.read(log.name).filter(col("received_day").isin(days)), "record_id", "anti"
    )
