"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from grantlens.errors import AuditError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Use the last value of a duplicate JSON key instead of failing to parse the policy.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split a skewed join key across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this timestamp type has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and reuse it across graph supersteps and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured Spark session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("grantlens").config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs require. Every source calls this, so any session can be used."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and ensure it is used for checkpoints.

    On a cluster, it must be set in `spark.checkpoint.dir`. Only a local-mode session falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise AuditError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="grantlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/grantlens/{prefix}-{uuid.uuid4().hex}"
