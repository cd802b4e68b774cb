"""Read input tables from Parquet or JSON Lines files using their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, when
from pyspark.sql.types import StructField, StructType

from grantlens.errors import InputError
from grantlens.scale.execution import ensure_scan_parallelism
from grantlens.session import configure
from grantlens.sources.schemas import (
    ATTRIBUTES,
    CRAWL_RECORDS,
    DOCUMENT_COLUMNS,
    REVIEWS,
    SCHEMAS,
)
from grantlens.storage.filesystem import read_first_and_last_file_columns

FILE_FORMATS = ("parquet", "json")

# Tables that take far longer to parse than to scan, each with an evenly distributed repartition key.
PARSE_HEAVY_TABLES = {ATTRIBUTES: "id", CRAWL_RECORDS: "record_id"}

# Default value for files that lack the document column. It is random, so no real document can collide with it.
_MISSING_COLUMN_SENTINEL = uuid.uuid4().hex


def table_path(data_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table in `data_dir`. It may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{table}.{file_format}"


def read_table(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read `table` from `path`.

    Fails immediately if the table is missing or if the first or last Parquet file lacks a column. Any
    other file without the document column, or a JSON line that is malformed or lacks a required column,
    fails the job that reads it.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; expected one of {FILE_FORMATS}"
        )
    schema = SCHEMAS[table] if file_format == "json" else parquet_schema(table)
    df = _load(
        configure(spark)
        .read.format(file_format)
        .schema(schema)
        .option("mode", "FAILFAST"),
        path,
        table,
    )
    if file_format == "json":
        df = df.select(
            *(
                field.name if field.nullable else _require_non_null(table, field)
                for field in schema
            )
        )
    else:
        _require_parquet_columns(df, table)
        df = require_documents(df, table)
    return (
        ensure_scan_parallelism(df, PARSE_HEAVY_TABLES[table])
        if table in PARSE_HEAVY_TABLES
        else df
    )


def parquet_schema(table: str) -> StructType:
    """Return the declared schema, with a missing document column defaulting to a sentinel instead of null."""
    field_metadata = {
        DOCUMENT_COLUMNS.get(table): {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    }
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                field.nullable,
                field_metadata.get(field.name),
            )
            for field in SCHEMAS[table]
        ]
    )


def require_documents(df: DataFrame, table: str) -> DataFrame:
    """Make a DataFrame read with `parquet_schema` fail on the missing-column sentinel. This adds no file reads."""
    if table not in DOCUMENT_COLUMNS:
        return df
    document_col = DOCUMENT_COLUMNS[table]
    error = raise_error(
        f"A file of table {table} lacks the required column {document_col}"
    )
    return df.withColumn(
        document_col,
        when(col(document_col) == _MISSING_COLUMN_SENTINEL, error).otherwise(
            col(document_col)
        ),
    )


def _require_parquet_columns(df: DataFrame, table: str) -> None:
    """Fail if the first or the last file lacks a declared column, which Spark would silently fill with nulls."""
    for file, file_columns in read_first_and_last_file_columns(df).items():
        missing = [name for name in SCHEMAS[table].names if name not in file_columns]
        if missing:
            raise InputError(
                f"Table {table} at {file} lacks the required column {', '.join(missing)}"
            )


def read_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawl feed from `data_dir`, including duplicate, late and malformed records."""
    return read_table(spark, table_path(data_dir, CRAWL_RECORDS), CRAWL_RECORDS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the security team's verdicts on findings from `data_dir`."""
    return read_table(spark, table_path(data_dir, REVIEWS), REVIEWS)


def _load(reader: DataFrameReader, path: str, table: str) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        raise InputError(
            f"Table {table} cannot be read from {path}: {error.getCondition()}"
        ) from error


def _require_non_null(table: str, field: StructField) -> Column:
    error = raise_error(
        f"A line of table {table} lacks the required column {field.name}"
    )
    return coalesce(field.name, error.cast(field.dataType)).alias(field.name)
