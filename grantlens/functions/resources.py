"""Predicates on the `service` and `provider_type` columns of resources, crawl records and grants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from grantlens.model import SHARE_SERVICES, SUPPORTED_RESOURCES, UNKNOWN, Catalog


def in_catalog(catalog: Catalog = SUPPORTED_RESOURCES) -> Column:
    """Check whether the row's resource type is in the catalog. Names match exactly; the result is never null."""
    fully_covered_services = [
        service for service, types in catalog.items() if types is None
    ]
    listed_types = [
        f"{service}/{name}"
        for service, types in catalog.items()
        for name in types or ()
    ]
    qualified_type = concat("service", lit("/"), "provider_type")
    return (
        col("service").isin(fully_covered_services) | qualified_type.isin(listed_types)
    ).eqNullSafe(True)


def is_role() -> Column:
    return col("service").eqNullSafe("iam") & col("provider_type").eqNullSafe("Role")


def has_share_list() -> Column:
    """Check whether the row's service grants access through share lists instead of policies."""
    return col("service").isin(*SHARE_SERVICES)


def fill_unknown(column: str) -> Column:
    """Replace nulls with `UNKNOWN` so the column can be used as a key, preserving the column name."""
    return coalesce(column, lit(UNKNOWN)).alias(column)
