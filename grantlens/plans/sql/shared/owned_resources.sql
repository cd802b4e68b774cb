-- Resources with the account that owns them.
SELECT id AS resource_id, uri AS arn, service, provider_type,
  coalesce(account_id, nullif(split_part(uri, ':', 5), ''), 'unknown') AS owner_account
FROM aws_resource
