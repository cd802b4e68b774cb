"""Shared operator helpers for reading tables, materializing intermediate results and joining them back to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64

from grantlens.scale.execution import materialize_as_parquet
from grantlens.scale.joins import lookup
from grantlens.session import configure
from grantlens.sources.files import table_path

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Vectorized code needs about 30x the size of its input text, so cap the batch size to bound Python worker memory.
BATCH_BYTES = 2 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings that the operators rely on."""
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return configure(spark)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, keeping all columns."""
    return configure_session(spark).read.parquet(table_path(data_dir, table))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate `doc_id`s. Rows with the same ID and text share a key."""
    return concat_ws(":", col("doc_id"), xxhash64(text_or_empty()))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` by writing it to the shared directory and reading it back.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df` to `df` on `join_key`. Unmatched rows get nulls.

    The first column of `lookup_df` is its unique key. The others overwrite columns of the same name in `df`.
    """
    key_col = unique_column_name(df, "attached_key")
    values_col = unique_column_name(df, "attached_values")
    lookup_key, *value_names = lookup_df.columns
    packed_df = lookup_df.select(
        col(lookup_key).alias(key_col), struct(*value_names).alias(values_col)
    )
    joined_df = lookup(df.withColumn(key_col, join_key), packed_df, key_col, "left")
    return joined_df.withColumns(
        {name: col(values_col)[name] for name in value_names}
    ).drop(key_col, values_col)
