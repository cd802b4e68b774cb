"""Input table schemas. JSON is stored as strings; non-nullable columns are required."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from grantlens.model import SHARE_KINDS

RESOURCES = "aws_resource"
ATTRIBUTES = "resource_attribute"
MEMBERS = "aws_organizations_account"
IMPORT_JOBS = "import_job"
PROVIDERS = "provider_account"
CRAWL_RECORDS = "crawl_record"
REVIEWS = "finding_review"
DEPLOYED_POLICIES = "deployed_policy"

SHARE_TABLES = tuple(kind.table for kind in SHARE_KINDS)
ESTATE_TABLES = (RESOURCES, ATTRIBUTES, MEMBERS, *SHARE_TABLES)
SNAPSHOT_TABLES = (*ESTATE_TABLES, IMPORT_JOBS, PROVIDERS)

# Maps each table to the document column that findings are derived from.
DOCUMENT_COLUMNS = {
    ATTRIBUTES: "attr_value",
    CRAWL_RECORDS: "payload",
    DEPLOYED_POLICIES: "policy",
    **{kind.table: kind.column for kind in SHARE_KINDS},
}

SCHEMAS: dict[str, StructType] = {
    RESOURCES: StructType()
    .add("id", LongType(), nullable=False)
    .add("uri", StringType(), nullable=False)
    .add("service", StringType())
    .add("provider_type", StringType())
    .add("account_id", StringType()),
    ATTRIBUTES: StructType()
    .add("id", LongType(), nullable=False)
    .add("resource_id", LongType(), nullable=False)
    .add("type", StringType())
    .add("attr_name", StringType())
    .add("attr_value", StringType()),
    MEMBERS: StructType()
    .add("id", StringType(), nullable=False)
    .add("account_status", StringType()),
    **{
        kind.table: StructType()
        .add("uri", StringType(), nullable=False)
        .add(kind.column, StringType())
        for kind in SHARE_KINDS
    },
    IMPORT_JOBS: StructType()
    .add("id", LongType(), nullable=False)
    .add("start_date", TimestampType(), nullable=False)
    .add("end_date", TimestampType())
    .add("provider_account_id", LongType(), nullable=False)
    .add("configuration", StringType(), nullable=False),
    PROVIDERS: StructType()
    .add("id", LongType(), nullable=False)
    .add("name", StringType()),
    CRAWL_RECORDS: StructType()
    .add("record_id", LongType(), nullable=False)
    .add("account_id", StringType(), nullable=False)
    .add("uri", StringType())
    .add("service", StringType())
    .add("provider_type", StringType())
    .add("observed_at", TimestampType())
    .add("received_at", TimestampType(), nullable=False)
    .add("outcome", StringType())
    .add("payload", StringType()),
    REVIEWS: StructType()
    .add("review_id", LongType(), nullable=False)
    .add("uri", StringType(), nullable=False)
    .add("reviewed_at", TimestampType(), nullable=False)
    .add("verdict", StringType()),
    DEPLOYED_POLICIES: StructType()
    .add("id", LongType(), nullable=False)
    .add("resource_id", LongType(), nullable=False)
    .add("policy", StringType()),
}
