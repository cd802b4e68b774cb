SELECT DISTINCT arn, coalesce(service, 'unknown') AS service, coalesce(provider_type, 'unknown') AS provider_type,
  owner_account, account_id,
  CASE
    WHEN account_id = '*' THEN 'public'
    WHEN account_id = owner_account THEN 'owner'
    WHEN is_member THEN 'in_org'
    ELSE 'external'
  END AS relation
FROM snapshot_grants
