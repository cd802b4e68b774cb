WITH hit (rule_name, account_id) AS (
  SELECT 'arn_account_id', account_id FROM arn_accounts
  UNION ALL SELECT 'extract_account_ids', if(starts_with(uri, 'arn:'), account_id, uri) FROM arn_accounts
  UNION ALL SELECT 'all_to_star', account_id FROM snapshot_grants WHERE table_name = 'aws_rds_dbsnapshot'
  UNION ALL SELECT 'snapshot_account_id', account_id FROM snapshot_grants WHERE table_name = 'aws_ec2_snapshot'
  UNION ALL
  SELECT 'allowed_account_ids', account_id FROM allowed_principals GROUP BY attribute_id, statement_no, account_id
  UNION ALL SELECT 'condition_allowed_accounts', account_id FROM condition_accounts
)
SELECT rule_name, account_id, count(*) AS hits FROM hit GROUP BY ALL
