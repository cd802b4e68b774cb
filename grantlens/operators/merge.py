"""Merge crawl records into a snapshot: the latest valid record for each URI replaces its existing rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    shiftright,
    when,
)

from grantlens.errors import AuditError
from grantlens.functions.normalize import normalized_text
from grantlens.functions.resources import has_share_list
from grantlens.model import SHARE_KINDS, Outcome, ShareKind
from grantlens.operators.crawl import (
    TIME_ORDER,
    VALID,
    latest_struct,
    get_latest_records,
    with_verdict,
)
from grantlens.operators.documents import (
    POLICY_NAME,
    POLICY_TYPE,
    is_policy_attribute,
    get_policy_documents,
    get_share_documents,
)
from grantlens.operators.imports import get_latest_import
from grantlens.scale.execution import (
    run_concurrently,
    materialize,
    materialize_as_parquet,
    union_all,
)
from grantlens.scale.joins import lookup
from grantlens.scale.numbering import number_rows
from grantlens.sources.schemas import ATTRIBUTES, RESOURCES
from grantlens.sources.snapshot import Snapshot

MAX_ID = 2**63 - 1
# New ids are allocated from an unused range of at least 2**ID_BLOCK_BITS values, more than any import needs.
ID_BLOCK_BITS = 48


def split_crawl_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into updates and deduplicated invalid records in a single pass.

    An update is the latest valid record for a URI, with its policy normalized.
    """
    is_valid = col("verdict") == VALID
    # Unlike in `get_latest_records`, the URI itself is the leading sort key: payloads compress far better that way.
    grouped = with_verdict(feed).groupBy(
        when(is_valid, col("uri")), when(~is_valid, col("record_id"))
    )
    deduplicated = grouped.agg(
        latest_struct(*feed.columns, "verdict").alias("record")
    ).select("record.*")
    payload = when(is_valid & _is_resource(), normalized_text("payload")).otherwise(
        col("payload")
    )
    # Materialize as Parquet so that the many steps that only need keys can prune the payload column.
    normalized = materialize_as_parquet(deduplicated.withColumn("payload", payload))
    return normalized.filter(is_valid).drop("verdict"), normalized.filter(~is_valid)


def drop_stale_updates(
    updates: DataFrame, watermarks: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Drop updates that are older than the record already imported for their URI.

    `watermarks` holds the timestamp and id of that record. Returns the remaining updates and the new watermarks.
    """
    incoming_watermarks = updates.select("uri", *TIME_ORDER)
    if watermarks is None:
        return updates, incoming_watermarks
    latest = materialize(
        get_latest_records(incoming_watermarks.unionByName(watermarks), "uri")
    )
    return materialize_as_parquet(updates.join(latest, latest.columns, "semi")), latest


def merge_tables(snapshot: Snapshot, updates: DataFrame) -> dict[str, DataFrame]:
    """Return the resource, attribute and share tables after applying `updates` (one record per URI).

    Existing resources and policies keep their ids, and new ids are assigned in URI order, so the
    merge is idempotent.
    """
    replaced, first_id = run_concurrently(
        snapshot.spark,
        lambda: materialize(_get_replaced_resources(snapshot.resources, updates)),
        lambda: find_first_unused_id(
            snapshot.resources.select("id"),
            snapshot.attributes.select("id", "resource_id"),
        ),
    )
    # Assigning ids requires a sort, so drop the policy text first and join it back afterwards.
    upserts = _assign_resource_ids(
        updates.drop("payload"), replaced, snapshot.attributes, first_id
    )
    with_policies = upserts.join(updates.select("record_id", "payload"), "record_id")
    return {
        RESOURCES: _replace_uris(snapshot.resources, updates, upserts),
        ATTRIBUTES: _merge_attributes(snapshot.attributes, replaced, with_policies),
        **{
            kind.table: _merge_shares(snapshot.table(kind.table), kind, updates)
            for kind in SHARE_KINDS
        },
    }


def find_first_unused_id(*tables: DataFrame) -> int:
    """Return the start of a large id range unused by any column of `tables`, above the maximum id if possible.

    Only the minimum and maximum of each of the 32,768 blocks of positive ids are collected to the driver.
    """
    ids = union_all(
        table.select(explode(array(*table.columns)).alias("id")) for table in tables
    )
    blocks = (
        ids.filter("id > 0")
        .groupBy(shiftright("id", ID_BLOCK_BITS))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    upper_bound = MAX_ID
    for _, block_min, block_max in [*sorted(blocks, reverse=True), (None, 0, 0)]:
        if upper_bound - block_max > 1 << ID_BLOCK_BITS:
            return block_max + 1
        upper_bound = block_min
    raise AuditError("The ids in use leave no room for new ones")


def _is_resource() -> Column:
    """Check whether an update produces a row in the resource table."""
    return (col("outcome") == Outcome.PRESENT) & ~has_share_list()


def _get_replaced_resources(resources: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `resource_id` and `uri` of existing rows for updated URIs; `lives_on` flags retained ids."""
    retained_ids = (
        resources.groupBy("uri")
        .agg(F.min("id").alias("smallest_id"))
        .join(updates, "uri")
        .select("uri", when(_is_resource(), col("smallest_id")).alias("surviving_id"))
    )
    is_retained = col("id").eqNullSafe(col("surviving_id")).alias("lives_on")
    return lookup(resources, retained_ids, "uri").select(
        col("id").alias("resource_id"), "uri", is_retained
    )


def _assign_resource_ids(
    updates: DataFrame, replaced: DataFrame, attributes: DataFrame, first_id: int
) -> DataFrame:
    """Return the resource updates with an `id` and a `policy_id` assigned to each.

    Only rows missing either id are sorted and numbered, and a routine import has few of those.
    """
    policy_ids = (
        attributes.filter(is_policy_attribute())
        .groupBy("resource_id")
        .agg(F.min("id").alias("policy_id"))
    )
    existing_ids = replaced.filter("lives_on").join(policy_ids, "resource_id", "left")
    matched = materialize(
        updates.filter(_is_resource()).join(existing_ids, "uri", "left")
    )
    needs_id = col("policy_id").isNull()
    new_id = col("number") + (first_id - 1)
    return (
        number_rows(matched.filter(needs_id), ["uri"], "number")
        .unionByName(matched.filter(~needs_id), allowMissingColumns=True)
        .withColumns(
            {
                "id": coalesce("resource_id", new_id),
                "policy_id": coalesce("policy_id", new_id),
            }
        )
    )


def _replace_uris(
    table: DataFrame, updates: DataFrame, new_rows: DataFrame
) -> DataFrame:
    unchanged = table.join(updates.select("uri"), "uri", "anti")
    return union_all(df.select(*table.columns) for df in (unchanged, new_rows))


def _merge_shares(table: DataFrame, kind: ShareKind, updates: DataFrame) -> DataFrame:
    matches_kind = (col("service") == kind.service) & (
        col("provider_type") == kind.provider_type
    )
    upserts = updates.filter(matches_kind & (col("outcome") == Outcome.PRESENT))
    return _replace_uris(
        table, updates, upserts.withColumnRenamed("payload", kind.column)
    )


def _merge_attributes(
    attributes: DataFrame, replaced: DataFrame, upserts: DataFrame
) -> DataFrame:
    is_retained = col("lives_on").isNull() | (col("lives_on") & ~is_policy_attribute())
    retained = attributes.join(replaced, "resource_id", "left").filter(is_retained)
    policies = upserts.filter(col("payload").isNotNull()).select(
        col("policy_id").alias("id"),
        col("id").alias("resource_id"),
        lit(POLICY_TYPE).alias("type"),
        lit(POLICY_NAME).alias("attr_name"),
        col("payload").alias("attr_value"),
    )
    return retained.select(*attributes.columns).unionByName(policies)


def with_finished_import(
    jobs: DataFrame, providers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Append a new latest job to the job log, with the same provider account and principal as the previous one.

    Its timestamps use the updates' arrival times rather than the wall clock, so a rerun logs the same job.
    """
    start_date = col("end_date") + timedelta(microseconds=1)
    max_received_at = updates.agg(F.max("received_at")).scalar()
    job = get_latest_import(jobs, providers).withColumns(
        {
            "id": lit(find_first_unused_id(jobs.select("id"))),
            "start_date": start_date,
            "end_date": greatest(start_date, max_received_at),
        }
    )
    return jobs.unionByName(job.select(*jobs.columns))


def describe_merge(before: Snapshot, after: Snapshot, updates: DataFrame) -> DataFrame:
    """Return the row and document counts, change type and source record (if any) per table and URI in `after`."""

    def get_uri_rows(snapshot: Snapshot, resources: DataFrame) -> DataFrame:
        document_count = col("document").isNotNull().cast("long").alias("documents")
        shares = get_share_documents(snapshot).select(
            "table_name", col("arn").alias("uri"), document_count
        )
        return resources.withColumn("table_name", lit(RESOURCES)).unionByName(
            shares, allowMissingColumns=True
        )

    policy_counts = (
        get_policy_documents(after.attributes)
        .groupBy("resource_id")
        .count()
        .toDF("id", "documents")
    )
    after_rows = get_uri_rows(
        after, after.resources.join(policy_counts, "id", "left")
    ).withColumn("merged", lit(True))
    before_rows = get_uri_rows(before, before.resources).withColumn(
        "merged", lit(False)
    )
    change_type = (
        when(col("record_id").isNull(), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    return (
        after_rows.unionByName(before_rows)
        .groupBy("table_name", "uri")
        .agg(
            count_if("merged").alias("row_count"),
            coalesce(F.sum(when(col("merged"), col("documents"))), lit(0)).alias(
                "documents"
            ),
            bool_or(~col("merged")).alias("existed"),
        )
        .filter(col("row_count") > 0)
        .join(updates.select("uri", "record_id"), "uri", "left")
        .select(
            "table_name",
            "uri",
            "row_count",
            "documents",
            "record_id",
            change_type.alias("change_type"),
        )
    )
