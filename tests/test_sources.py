"""Verify that sources preserve snapshot data and raise clear errors for invalid input."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from grantlens.errors import InputError
from grantlens.jobs import all_jobs
from grantlens.plans.importing import resource_scope
from grantlens.sources.schemas import ATTRIBUTES, CRAWL_RECORDS, MEMBERS, RESOURCES
from grantlens.sources.snapshot import read_snapshot
from tests.estate import OWNER, START, Estate


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("crawl_validation", CRAWL_RECORDS, "payload"),
        ("crawl_exposure", CRAWL_RECORDS, "payload"),
        ("stream_current_exposure", CRAWL_RECORDS, "payload"),
    ],
)
def test_job_fails_when_document_column_is_missing(spark, tmp_path, job, table, column):
    file_path = Path(
        Estate().write(tmp_path / "my data"), f"{table}.parquet", "part-0.parquet"
    )
    pq.write_table(pq.read_table(file_path).drop_columns(column), file_path)
    with pytest.raises(InputError, match=f"lacks the required column {column}"):
        all_jobs()[job](spark, str(tmp_path / "my data"))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("crawl_validation", CRAWL_RECORDS, "payload"),
        ("crawl_exposure", CRAWL_RECORDS, "payload"),
        ("stream_current_exposure", CRAWL_RECORDS, "payload"),
    ],
)
def test_job_fails_when_one_part_file_lacks_document_column(
    spark, tmp_path, job, table, column
):
    estate = Estate()
    public_policy = '{"Statement": [{"Effect": "Allow", "Principal": "*"}]}'
    estate.resource("arn:aws:s3:::a", public_policy)
    estate.record("arn:aws:s3:::a", START, public_policy)
    estate.rows["aws_rds_dbsnapshot"].append(
        (f"arn:aws:rds:eu-west-1:{OWNER}:snapshot:a", '["all"]')
    )
    table_dir = Path(estate.write(tmp_path), f"{table}.parquet")
    valid_table = pq.read_table(table_dir / "part-0.parquet")
    pq.write_table(valid_table.drop_columns(column), table_dir / "part-1.parquet")
    pq.write_table(valid_table, table_dir / "part-2.parquet")
    with pytest.raises(
        PySparkException,
        match=f"A file of table {table} lacks the required column {column}",
    ):
        all_jobs()[job](spark, str(tmp_path)).collect()


# The JSON in the second case is deliberately truncated.
@pytest.mark.parametrize(
    ("line", "complaint"),
    [('{"ID": "1"}', "required column id"), ('{"id', "MALFORMED")],
)
def test_invalid_json_line_raises_error(spark, tmp_path, line, complaint):
    (tmp_path / f"{MEMBERS}.json").write_text(f'{{"id": "007"}}\n{line}\n')
    with pytest.raises(Exception, match=complaint):
        read_snapshot(spark, str(tmp_path), "json").members.collect()


def test_resource_scope_filters_by_catalog(spark, tmp_path):
    estate = Estate()
    for kind in (
        ("s3", "Bucket"),
        ("s3", "Other"),
        ("s3", None),
        ("new", None),
        ("New", "Any"),
        (None, "Bucket"),
    ):
        estate.resource("a", kind=kind)
    in_scope_df = resource_scope(
        spark, estate.write(tmp_path), {"s3": ["Bucket"], "new": None}
    )
    assert {(row.service, row.provider_type) for row in in_scope_df.collect()} == {
        ("s3", "Bucket"),
        ("new", None),
    }
