-- The audited account's findings after an import: crawled ARNs are judged by their newest record.
WITH entry AS (
  SELECT uri AS arn, service, provider_type, unnest(grant_list) AS grantee
  FROM readings
  WHERE is_newest AND service NOT IN ('ec2', 'rds')
  UNION ALL
  SELECT arn, service, provider_type, account_id
  FROM share_elements
  WHERE account_id IS NOT NULL AND record_id IN (SELECT record_id FROM readings WHERE is_newest AND outcome = 'present')
), owned AS (
  SELECT *, (SELECT account FROM report_metadata) AS owner FROM entry
), sided AS (
  SELECT *, CASE
    WHEN service NOT IN ('ec2', 'rds') AND grantee IN ('*', owner) THEN 'unlisted'
    WHEN grantee IN (SELECT id FROM aws_organizations_account) AND grantee <> owner THEN 'in_org'
    ELSE 'external'
  END AS side
  FROM owned
), finding AS (
  SELECT arn, service, provider_type,
    coalesce(list(grantee ORDER BY grantee) FILTER (side = 'in_org'), []) AS inorg_list,
    coalesce(list(grantee ORDER BY grantee) FILTER (side = 'external'), []) AS external_list,
    bool_or(grantee = '*') AS is_public, 0 AS old_ordinal
  FROM sided
  GROUP BY arn, service, provider_type
  UNION ALL
  SELECT arn, service, provider_type, inorg_list, external_list, is_public, ordinal
  FROM audited_findings
  WHERE arn NOT IN (SELECT uri FROM readings)
)
SELECT *, CASE WHEN is_public THEN 0 WHEN external_list <> [] THEN 1 WHEN inorg_list <> [] THEN 2 ELSE 3 END AS rank
FROM finding
