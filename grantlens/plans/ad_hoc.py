"""Ad hoc SQL over a snapshot, with the audit rules registered as SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlens.functions.sql_rules import install_sql_functions
from grantlens.operators.statements import statements
from grantlens.sources.schemas import SNAPSHOT_TABLES
from grantlens.sources.snapshot import Snapshot, read_snapshot

RULE_HITS_QUERY = """
WITH
rds_list AS (SELECT parse_document(restore) AS parsed FROM aws_rds_dbsnapshot),
ec2_list AS (SELECT parse_document(createvolumepermissions) AS parsed FROM aws_ec2_snapshot),
hit (rule_name, account_id) AS (
  SELECT 'arn_account_id', arn_account_id(uri) FROM aws_resource
  UNION ALL
  SELECT 'extract_account_ids', found.account_id FROM aws_resource, LATERAL extract_account_ids(uri) AS found
  UNION ALL
  SELECT 'all_to_star', all_to_star(scalar_text(element))
  FROM rds_list LATERAL VIEW explode(try_cast(parsed AS ARRAY<VARIANT>)) AS element
  UNION ALL
  SELECT 'snapshot_account_id', snapshot_account_id(element)
  FROM ec2_list LATERAL VIEW explode(try_cast(parsed AS ARRAY<VARIANT>)) AS element
  UNION ALL
  SELECT 'allowed_account_ids', account_id FROM policy_statement, LATERAL allowed_account_ids(statement)
  UNION ALL
  SELECT 'condition_allowed_accounts', account_id
  FROM policy_statement, LATERAL condition_allowed_accounts(coalesce(statement:Condition, parse_json('{}')))
)
SELECT rule_name, account_id, count(*) AS hits FROM hit WHERE account_id IS NOT NULL GROUP BY ALL
"""


def register_sql_objects(snapshot: Snapshot) -> None:
    """Register the snapshot tables and `policy_statement` as temp views, and the account rules as SQL functions."""
    for table in SNAPSHOT_TABLES:
        snapshot.table(table).createOrReplaceTempView(table)
    statements(snapshot.attributes).createOrReplaceTempView("policy_statement")
    install_sql_functions(snapshot.spark)


def sql_functions(
    spark: SparkSession, data_dir: str, query: str = RULE_HITS_QUERY
) -> DataFrame:
    """Run a SQL `query` against the snapshot. The default query counts matches per rule and account."""
    register_sql_objects(read_snapshot(spark, data_dir))
    return spark.sql(query)
