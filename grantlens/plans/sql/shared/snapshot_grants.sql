-- Each distinct policy grant of a known resource, and each share entry, with the resource's owner.
SELECT *, account_id IN (SELECT id FROM aws_organizations_account) AS is_member
FROM (
  SELECT 'resource_attribute' AS table_name, resource_id, arn, service, provider_type, owner_account, account_id
  FROM effective_grants JOIN owned_resources USING (resource_id)
  UNION ALL
  SELECT table_name, NULL, arn, service, provider_type, coalesce(nullif(split_part(arn, ':', 5), ''), 'unknown'),
    account_id
  FROM share_elements
  WHERE record_id IS NULL AND account_id IS NOT NULL
)
