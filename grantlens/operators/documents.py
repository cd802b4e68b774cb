"""Parse a snapshot's JSON documents (policies and share lists) into arrays of grantees.

Parsing is the most expensive step of every job. It runs once per document, before any shuffle,
so only short account lists are shuffled. Rows with malformed documents are kept, with the
reason recorded in the `rejection` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from grantlens.functions.evaluation_order import pushdown_barrier
from grantlens.functions.share_lists import share_grantees
from grantlens.functions.statements import policy_grantees
from grantlens.model import SHARE_KINDS, ShareKind
from grantlens.scale.execution import materialize_all, union_all
from grantlens.sources.schemas import ATTRIBUTES
from grantlens.sources.snapshot import Snapshot

POLICY_TYPE = "Metadata"
POLICY_NAME = "Policy"


def is_policy_attribute() -> Column:
    """Return whether a row is a policy attribute. Never null."""
    return col("type").eqNullSafe(POLICY_TYPE) & col("attr_name").eqNullSafe(
        POLICY_NAME
    )


def get_policy_documents(attributes: DataFrame) -> DataFrame:
    """Return `attribute_id`, `resource_id` and `document` for each non-null policy attribute."""
    return attributes.filter(
        is_policy_attribute() & col("attr_value").isNotNull()
    ).select(
        col("id").alias("attribute_id"),
        "resource_id",
        col("attr_value").alias("document"),
    )


def get_share_documents(
    snapshot: Snapshot, kinds: Sequence[ShareKind] = SHARE_KINDS
) -> DataFrame:
    """Union the share tables into rows of `table_name`, `service`, `provider_type`, `arn` and `document`."""
    return union_all(
        snapshot.table(kind.table).select(
            lit(kind.table).alias("table_name"),
            lit(kind.service).alias("service"),
            lit(kind.provider_type).alias("provider_type"),
            col("uri").alias("arn"),
            col(kind.column).alias("document"),
        )
        for kind in kinds
    )


def parse_policies_into(
    attributes: DataFrame, output_col: str, parse_expr: Column
) -> DataFrame:
    """Replace each policy's `document` with `output_col`. `parse_expr` must be null for malformed documents."""
    return parse_policy_documents(
        get_policy_documents(attributes), ATTRIBUTES, output_col, parse_expr
    )


def parse_policy_documents(
    documents: DataFrame, table: str, output_col: str, parse_expr: Column
) -> DataFrame:
    """Like `parse_policies_into`, for rows from `table` with the `get_policy_documents` schema."""
    rejection = _build_rejection(
        lit(table), "attribute_id", "the policy is not a JSON object", output_col
    )
    return (
        documents.withColumn(output_col, pushdown_barrier(parse_expr))
        .withColumn("rejection", rejection)
        .drop("document")
    )


def parse_policies(attributes: DataFrame) -> DataFrame:
    """Return one row per policy with its distinct `grantees`."""
    return parse_policies_into(attributes, "grantees", policy_grantees("document"))


def parse_shares(documents: DataFrame) -> DataFrame:
    """Parse each row from `get_share_documents` into a `grantees` array, keeping duplicates."""
    rejection = _build_rejection(
        col("table_name"), "arn", "the share list is not a JSON array", "grantees"
    )
    parsed = documents.withColumn(
        "grantees", pushdown_barrier(share_grantees("document"))
    )
    return parsed.withColumn("rejection", rejection).drop("document")


def _build_rejection(
    table: Column, key_col: str, reason: str, parsed_col: str
) -> Column:
    details = struct(
        table.alias("table_name"),
        col(key_col).cast("string").alias("row_key"),
        lit(reason).alias("reason"),
        "document",
    )
    return when(col("document").isNotNull() & col(parsed_col).isNull(), details)


def get_rejections(*parsed_dfs: DataFrame) -> DataFrame:
    """Return `table_name`, `row_key`, `reason` and the original `document` for each malformed document."""
    return union_all(
        df.filter(col("rejection").isNotNull()).select("rejection.*")
        for df in parsed_dfs
    )


class ParsedDocuments(NamedTuple):
    """The parsed policies and share lists of a snapshot."""

    policies: DataFrame
    shares: DataFrame

    def materialized(self) -> ParsedDocuments:
        """Materialize both DataFrames so jobs that reuse them parse the documents only once."""
        return ParsedDocuments(*materialize_all(*self))


def parse_documents(snapshot: Snapshot) -> ParsedDocuments:
    return ParsedDocuments(
        parse_policies(snapshot.attributes), parse_shares(get_share_documents(snapshot))
    )
