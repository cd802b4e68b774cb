"""Joins that let adaptive query execution (AQE) split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on the join key, to an aggregated `table`.

    There is no broadcast hint: Spark broadcasts a side that is under its size threshold, and
    shuffles otherwise. It only splits a skewed partition of a shuffle join if both sides come
    directly from a shuffle, which is not true of a side just grouped by the join key. Null-safe
    equality requires a different partitioning from the grouping, so each side gets its own shuffle.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column `flag` marking the rows that have a match in `keys`, which may contain duplicates."""
    flagged_keys = keys.distinct().withColumn(flag, lit(True))
    return lookup(rows, flagged_keys, keys.columns, "left").withColumn(
        flag, col(flag).isNotNull()
    )
