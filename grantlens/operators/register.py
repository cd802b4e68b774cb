"""Maintain a register of each resource's latest state, updated incrementally from new records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from grantlens.functions.access import is_exposed
from grantlens.scale.execution import sort_prefix


def build_register_entries(readings: DataFrame) -> DataFrame:
    """Convert each row of `readings` into an unmerged register entry."""
    exposed_at = when(is_exposed(col("access")), col("observed_at"))
    return readings.select(
        "uri",
        "record_id",
        "account_id",
        "access",
        col("observed_at").alias("first_seen"),
        col("observed_at").alias("last_seen"),
        exposed_at.alias("first_exposed"),
        exposed_at.alias("last_exposed"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per URI and derive its `finding_state`.

    Every column derives from a minimum or a maximum, so loads are order-independent and idempotent.
    """
    latest = F.max(struct("last_seen", "record_id", "account_id", "access"))
    ever_exposed = count("last_exposed") > 0
    state = (
        when(is_exposed(latest["access"]), "open")
        .when(ever_exposed, "resolved")
        .otherwise("clean")
    )
    merged = entries.groupBy(sort_prefix("uri").alias("uri_hash"), "uri").agg(
        *(latest[name].alias(name) for name in ("record_id", "account_id", "access")),
        state.alias("finding_state"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first_exposed").alias("first_exposed"),
        F.max("last_exposed").alias("last_exposed"),
    )
    return merged.drop("uri_hash")
