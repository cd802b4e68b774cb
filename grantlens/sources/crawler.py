"""Crawl the member accounts by calling a provider's API from the executors."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from grantlens.functions.resources import in_catalog
from grantlens.model import Catalog, Outcome
from grantlens.scale.execution import materialize
from grantlens.scale.numbering import number_rows
from grantlens.sources.cloud_api import (
    AccessDenied,
    CloudApi,
    NotFound,
    Page,
    Throttled,
)
from grantlens.sources.schemas import CRAWL_RECORDS, SCHEMAS

MAX_ATTEMPTS = 8
INITIAL_BACKOFF_SECONDS = 0.1
ROWS_PER_BATCH = 10_000

LISTED_COLUMNS = ("account_id", "service", "provider_type", "uri")
LISTED_SCHEMA = ", ".join(f"{name} string" for name in LISTED_COLUMNS)
READ_SCHEMA = f"{LISTED_SCHEMA}, outcome string, payload string, observed_at timestamp"


def crawl(
    members: DataFrame,
    connect: Callable[[], CloudApi],
    catalog: Catalog,
    first_record_id: int,
    parallelism: int,
) -> DataFrame:
    """Read every resource in `catalog` from every member account and return materialized crawl records.

    Resources are first listed per account and service, then repartitioned for reading, so a large
    account is spread across all `parallelism` tasks. Both steps are checkpointed because the API could
    return different results on recomputation. Unauthorized list and read requests are recorded as denied.
    """
    return crawl_in_steps(
        members,
        lambda requests: _repartition_calls(requests, parallelism).mapInArrow(
            partial(list_resources, connect), LISTED_SCHEMA
        ),
        lambda requests: _repartition_calls(requests, parallelism).mapInArrow(
            partial(read_documents, connect), READ_SCHEMA
        ),
        catalog,
        first_record_id,
    )


def crawl_in_steps(
    members: DataFrame,
    list_step: Callable[[DataFrame], DataFrame],
    read_step: Callable[[DataFrame], DataFrame],
    catalog: Catalog,
    first_record_id: int,
) -> DataFrame:
    """Like `crawl`, with custom steps that apply `list_resources` and `read_documents` to a DataFrame of requests."""
    accounts = members.select(col("id").alias("account_id")).distinct()
    list_requests = accounts.withColumn("service", explode(lit(list(catalog))))
    resources = materialize(list_step(list_requests))
    read_requests = resources.filter(
        in_catalog(catalog) | col("uri").isNull()
    ).distinct()
    documents = materialize(read_step(read_requests))
    return (
        number_rows(documents, ["observed_at", *LISTED_COLUMNS], "record_id")
        .withColumn("record_id", col("record_id") + (first_record_id - 1))
        .withColumn("received_at", lit(datetime.now(timezone.utc)))
        .select(*SCHEMAS[CRAWL_RECORDS].names)
    )


def _repartition_calls(requests: DataFrame, parallelism: int) -> DataFrame:
    return requests.repartition(parallelism, *requests.columns).sortWithinPartitions(
        "account_id"
    )


def list_resources(
    connect: Callable[[], CloudApi], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    api = connect()
    schema = pa.schema((name, pa.string()) for name in LISTED_COLUMNS)
    resources = (
        {**request, "provider_type": provider_type, "uri": uri}
        for batch in batches
        for request in batch.to_pylist()
        for provider_type, uri in _paginate_resources(api, **request)
    )
    while rows := list(islice(resources, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _paginate_resources(
    api: CloudApi, account_id: str, service: str
) -> Iterator[tuple[str | None, str | None]]:
    token = None
    while True:
        try:
            page = _call_with_backoff(api.list_resources, account_id, service, token)
        except AccessDenied:
            page = Page([(None, None)])
        yield from page.resources
        if (token := page.next_token) is None:
            return


def read_documents(
    connect: Callable[[], CloudApi], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    api = connect()
    result_fields = [
        ("outcome", pa.string()),
        ("payload", pa.string()),
        ("observed_at", pa.timestamp("us", "UTC")),
    ]
    for batch in batches:
        rows = [
            {
                **row,
                **_fetch_document(api, row),
                "observed_at": datetime.now(timezone.utc),
            }
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *result_fields])
        )


def _fetch_document(
    api: CloudApi, resource: dict[str, str | None]
) -> dict[str, str | None]:
    if resource["uri"] is None:
        return {"outcome": Outcome.DENIED}
    try:
        payload = _call_with_backoff(
            api.read_document, *(resource[name] for name in LISTED_COLUMNS)
        )
    except AccessDenied:
        return {"outcome": Outcome.DENIED}
    except NotFound:
        return {"outcome": Outcome.DELETED}
    return {"outcome": Outcome.PRESENT, "payload": payload}


def _call_with_backoff(func: Callable, *args: str | None) -> Any:
    """Call `func`, retrying with exponential backoff and jitter if throttled. A failed last attempt fails the task."""
    for attempt in range(MAX_ATTEMPTS - 1):
        try:
            return func(*args)
        except Throttled:
            time.sleep(random.uniform(0, INITIAL_BACKOFF_SECONDS * 2**attempt))
    return func(*args)
