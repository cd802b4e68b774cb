"""The nine tables that describe an organization's resources at one point in time."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from grantlens.session import configure
from grantlens.sources.files import read_table, table_path
from grantlens.sources.schemas import (
    ATTRIBUTES,
    IMPORT_JOBS,
    MEMBERS,
    PROVIDERS,
    RESOURCES,
)
from grantlens.storage.store import Store


class Snapshot:
    """A source-agnostic snapshot. `load_table` loads each table by name on first access."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = configure(spark)
        self.table = cache(load_table)

    @property
    def resources(self) -> DataFrame:
        return self.table(RESOURCES)

    @property
    def attributes(self) -> DataFrame:
        return self.table(ATTRIBUTES)

    @property
    def members(self) -> DataFrame:
        return self.table(MEMBERS)

    @property
    def import_jobs(self) -> DataFrame:
        return self.table(IMPORT_JOBS)

    @property
    def providers(self) -> DataFrame:
        return self.table(PROVIDERS)


def read_snapshot(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> Snapshot:
    """Read a snapshot from a directory of `TABLE.parquet` or `TABLE.json` files, or from a published import."""
    store = Store(spark, data_dir)
    if store.has(RESOURCES):
        return Snapshot(spark, store.read)
    return Snapshot(
        spark,
        lambda name: read_table(
            spark, table_path(data_dir, name, file_format), name, file_format
        ),
    )
