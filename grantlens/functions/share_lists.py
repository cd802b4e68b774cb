"""Extract grantees from the share lists of snapshots and machine images."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, col, lower, transform, when

from grantlens.functions.evaluation_order import bind
from grantlens.functions.json_values import Json, read_json
from grantlens.model import ANYONE

EVERYONE_GROUP = "all"


def wildcard_grantee(name: Column) -> Column:
    """Normalize the 'all' group (case-insensitive) to the wildcard used in policies."""
    return when(lower(name) == EVERYONE_GROUP, ANYONE).otherwise(name)


def permission_grantee(permission: Json) -> Column:
    """Return the grantee of an EC2 permission: its `Group`, falling back to its `UserId`."""
    group = permission["Group"]
    return when(group.cast("string").isNotNull(), group.scalar()).otherwise(
        permission["UserId"].scalar()
    )


def element_grantee(element: Json, service: Column) -> Column:
    """Return the grantee of a list element, or null. EC2 lists contain permissions; RDS lists contain plain IDs."""
    return bind(
        when(service == "ec2", permission_grantee(element)).otherwise(element.scalar()),
        wildcard_grantee,
    )


def list_elements(text: Column) -> Column:
    """Parse a share list into an array of variants, or null if the text is not a JSON array."""
    return read_json(text, lambda share_list: share_list.cast("array<variant>"))


@cache
def share_grantees(column: str) -> Column:
    """Return the grantees of the share list in `column`, including duplicates, or null if it cannot be parsed.

    The row's `service` column determines how the elements are parsed.
    """
    elements = list_elements(col(column))
    return array_compact(
        transform(
            elements, lambda element: element_grantee(Json(element), col("service"))
        )
    )
