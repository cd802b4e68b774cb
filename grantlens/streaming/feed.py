"""Stream the crawl feed and commit each micro-batch to an output directory exactly once."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantlens.errors import AuditError
from grantlens.scale.execution import ensure_scan_parallelism
from grantlens.sources.files import (
    parquet_schema,
    read_table,
    require_documents,
    table_path,
)
from grantlens.sources.schemas import CRAWL_RECORDS
from grantlens.storage.filesystem import Folder
from grantlens.storage.store import Store, open_output

PROGRESS_DIR = "_progress"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an `interval` such as '5 minutes', the query keeps running and polls for new files that often.
    Without one, it processes all available data and stops; the next run resumes from the checkpoint.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


DEFAULT_TRIGGER = TriggerConfig()


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the crawl records at `path`. The path is read as a glob, so it can also match a single file."""
    parent_dir, name = path.rsplit("/", 1)
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent_dir)
    reader = spark.readStream.schema(parquet_schema(CRAWL_RECORDS)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file's.
    records_df = reader.option("maxFileAge", "36500d").parquet(
        f"{escaped_dir}/{{{name}}}"
    )
    return require_documents(records_df, CRAWL_RECORDS)


def run_feed_stream(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    output_dir: str | None,
    process_batch: Callable[[DataFrame, Store], None],
    pace: TriggerConfig,
) -> Store:
    """Call `process_batch` on each micro-batch of the feed in `data_dir` and return the final output store.

    Each batch's writes are committed together with its batch ID. Spark may replay the last batch
    on restart; it is skipped if already committed. Checkpoints are kept per `job_name`, so jobs
    that share an output directory, one at a time, each process the whole feed.
    """
    output = open_output(spark, output_dir, job_name)
    feed_path = table_path(data_dir, CRAWL_RECORDS)
    output_path = output.root.path
    last_batch_key = f"{job_name} batch"
    checkpoint_dir = f"{PROGRESS_DIR}/{job_name}"
    if last_batch_key in output.notes and not output.root.exists(checkpoint_dir):
        # Without the checkpoint, batch IDs restart at 0 and new batches would be skipped as already committed.
        raise AuditError(
            f"{output_path}/{checkpoint_dir} has been lost; start {job_name} again in a new folder"
        )

    def validate_feed_schema() -> None:
        if Folder(spark, feed_path).exists("."):
            read_table(spark, feed_path, CRAWL_RECORDS)

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, output_path)
        if batch_id <= store.notes.get(last_batch_key, -1):
            logger.info(
                "Batch %d of %s was published before the stop and is skipped",
                batch_id,
                job_name,
            )
            return
        validate_feed_schema()
        with store:
            process_batch(ensure_scan_parallelism(batch, "record_id"), store)
            store.notes[last_batch_key] = batch_id

    validate_feed_schema()
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    records_df = read_feed_stream(spark, feed_path, pace.files_per_batch)
    writer = records_df.writeStream.foreachBatch(process_batch_once).option(
        "checkpointLocation", f"{output_path}/{checkpoint_dir}"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    store = Store(spark, output_path)
    if last_batch_key not in store.notes:
        # No data has arrived yet. Publish empty tables so readers do not fail on missing ones.
        with store:
            process_batch(spark.createDataFrame([], records_df.schema), store)
    return store
