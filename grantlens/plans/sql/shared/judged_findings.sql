-- Every finding twice: judged against the audited account, and against its own (`org_wide`).
WITH judged AS (
  SELECT false AS org_wide, * REPLACE ((SELECT account FROM report_metadata) AS owner_account) FROM snapshot_grants
  UNION ALL
  SELECT true, * FROM snapshot_grants
), sorted AS (
  SELECT *, CASE
    WHEN resource_id IS NOT NULL AND account_id IN ('*', owner_account) THEN 'unlisted'
    WHEN is_member AND account_id <> owner_account THEN 'in_org'
    ELSE 'external'
  END AS side
  FROM judged
), listed AS (
  SELECT org_wide, owner_account, table_name, resource_id, arn, service, provider_type,
    coalesce(list(account_id ORDER BY account_id) FILTER (side = 'in_org'), []) AS inorg_list,
    coalesce(list(account_id ORDER BY account_id) FILTER (side = 'external'), []) AS external_list,
    bool_or(account_id = '*') AS is_public
  FROM sorted
  GROUP BY ALL
), ranked AS (
  SELECT *, CASE WHEN is_public THEN 0 WHEN external_list <> [] THEN 1 WHEN inorg_list <> [] THEN 2 ELSE 3 END AS rank,
    list_position(
      ['resource_attribute', 'aws_ec2_snapshot', 'aws_ec2_image', 'aws_rds_dbsnapshot', 'aws_rds_dbclustersnapshot'],
      table_name
    ) AS source_rank
  FROM listed
)
SELECT *,
  array_to_string(inorg_list, ', ') AS inorg_accounts,
  array_to_string(external_list, ', ') AS external_accounts,
  ['Public', 'External Accounts', 'In-Org Accounts', 'Private'][rank + 1] AS access,
  row_number() OVER (PARTITION BY org_wide, owner_account ORDER BY rank, arn, source_rank, resource_id) AS ordinal
FROM ranked
