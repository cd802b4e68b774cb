"""An output directory whose tables and reports are committed together atomically.

Each run writes to its own subdirectories, `NAME/run=VERSION-TOKEN`, and then publishes a manifest
that maps each name to its subdirectories. Readers use the latest manifest, so they never see a
partial write, a failed run leaves the last successful one in place, and a rerun replaces it.
Nothing is ever deleted; `superseded` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantlens.errors import ConcurrentUpdateError, InputError
from grantlens.scale.execution import run_concurrently
from grantlens.session import configure, new_scratch_path
from grantlens.storage.filesystem import Folder

MANIFESTS = "_manifests"

logger = logging.getLogger(__name__)


class Store:
    """The latest published version of an output directory, plus this instance's uncommitted writes.

    As a context manager, it publishes its writes if the block exits without an exception. Only one
    run may write to a directory at a time. `notes` holds metadata that is published with the
    tables, which lets a job record its progress.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.root = Folder(spark, path)
        self.version = self._newest_version()
        manifest = (
            json.loads(self.root.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._parts: dict[str, list[str]] = manifest.get("parts", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})

    def __enter__(self) -> Store:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.publish()

    def has(self, name: str) -> bool:
        return bool(self._parts.get(name))

    def withdraw(self, name: str) -> None:
        """Remove `name` from the current state. Its directories become superseded."""
        if self.has(name):
            self._parts[name] = []

    def parts(self, name: str) -> list[str]:
        """Return the subdirectories that make up `name`, oldest first, relative to the root."""
        if not self.has(name):
            raise InputError(f"{self.root.path} holds nothing named {name}")
        return self._parts[name]

    def path(self, name: str) -> str:
        """Return the directory of a single-part output, such as a report."""
        return f"{self.root.path}/{self.parts(name)[-1]}"

    def new_path(self, name: str, keep: int = 0) -> str:
        """Allocate the path for a new part that replaces all but the first `keep` parts of `name`."""
        part = f"{name}/run={self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        self._parts[name] = [*self._parts.get(name, [])[:keep], part]
        return self.path(name)

    def read(self, name: str, skip: int = 0) -> DataFrame:
        """Read a stored table, skipping its first `skip` parts."""
        paths = [f"{self.root.path}/{part}" for part in self.parts(name)[skip:]]
        schema = StructType.fromJson(self._schemas[name])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root.path}/{name}"
        )
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), keep: int = 0
    ) -> None:
        """Overwrite the table `name` with `df`, retaining its first `keep` parts."""
        self._schemas[name] = df.schema.jsonValue()
        df.write.parquet(
            self.new_path(name, keep), partitionBy=list(partition_by) or None
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` to the table `name` as a new part."""
        self.replace(name, df, partition_by, keep=len(self._parts.get(name, [])))

    def publish(self) -> None:
        """Commit all pending writes, making them visible to readers with a single manifest rename."""
        temp_name = f"{MANIFESTS}/draft-{uuid.uuid4().hex}"
        self.root.write_text(
            temp_name,
            json.dumps(
                {"parts": self._parts, "notes": self.notes, "schemas": self._schemas}
            ),
        )
        try:
            self.root.rename(temp_name, _manifest_name(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"Another run has published to {self.root.path} in the meantime"
            ) from error
        self.version += 1
        logger.info("Published version %d of %s", self.version, self.root.path)

    def superseded(self) -> list[str]:
        """List the directories of replaced and failed runs, which the current state does not reference."""
        active_parts = {part for parts in self._parts.values() for part in parts}
        all_parts = (
            f"{name}/{run}" for name in self._parts for run in self.root.names_in(name)
        )
        return [
            f"{self.root.path}/{part}" for part in all_parts if part not in active_parts
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.root.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:010d}.json"


def open_output(spark: SparkSession, output_dir: str | None, job_name: str) -> Store:
    """Open a job's output store, defaulting to a new path under the shared scratch directory."""
    return Store(spark, output_dir or new_scratch_path(spark, job_name))
