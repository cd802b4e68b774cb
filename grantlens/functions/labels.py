"""Format findings for display in reports and dashboards."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    to_csv,
    when,
)

from grantlens.model import Access

LIST_SEPARATOR = ", "
EMPTY_LABEL = "<NONE>"
MAX_ACCOUNTS_SHOWN = 8

# Name prefix the importer gives a provider account when it finds no organization.
PLACEHOLDER_ORGANIZATION = "OrgDummy"

# Display color for each access class.
COLORS = {
    Access.PUBLIC: "red",
    Access.EXTERNAL: "orange",
    Access.IN_ORG: "yellow",
    Access.PRIVATE: "green",
}


def fill(template: str, *values: Column | str) -> Column:
    """Replace each %s in `template` with a value, or '' for null. Avoids the per-row parsing of `format_string`."""
    first, *rest = map(lit, template.split("%s"))
    return concat_ws("", first, *chain.from_iterable(zip(values, rest, strict=True)))


def format_list(values: Column | str) -> Column:
    """Join an array's elements into a string, preserving their order."""
    return array_join(values, LIST_SEPARATOR)


def format_set(values: Column | str) -> Column:
    """Join an array's distinct elements into a string, sorted in byte order."""
    return format_list(sort_array(array_distinct(values)))


def account_list_label(accounts: Column) -> Column:
    """Format accounts to fit a table cell: 'a, b (2)', or a truncated list ending in '...(+k)'."""
    count = size(accounts)
    preview = format_list(F.slice(accounts, 1, MAX_ACCOUNTS_SHOWN))
    return (
        when(
            count > MAX_ACCOUNTS_SHOWN,
            fill("%s...(+%s)", preview, count - MAX_ACCOUNTS_SHOWN),
        )
        .when(count > 0, fill("%s (%s)", preview, count))
        .otherwise(EMPTY_LABEL)
    )


def color(access: Column) -> Column:
    return map_from_arrays(lit(list(COLORS)), lit(list(COLORS.values())))[access]


def yes_no(flag: Column) -> Column:
    return when(flag, "yes").otherwise("no")


def organization_label(name: Column) -> Column:
    """Return a provider account's name, or `EMPTY_LABEL` if it is a placeholder for a missing organization."""
    return when(name.startswith(PLACEHOLDER_ORGANIZATION), EMPTY_LABEL).otherwise(name)


def time_label(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp like 'Tue, 02 Mar 2021 14:20:10 PST' in `zone`, regardless of the session time zone.

    `date_format` always uses the session time zone, whereas the CSV formatter accepts one as an option.
    """
    return to_csv(
        struct(timestamp),
        {
            "timestampFormat": "EEE, dd MMM yyyy HH:mm:ss z",
            "timeZone": zone,
            "sep": "|",
        },
    )
