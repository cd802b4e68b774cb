SELECT resource_id,
  coalesce(string_agg(account_id, ', ' ORDER BY account_id) FILTER (in_org), '') AS inorg_accounts,
  coalesce(string_agg(account_id, ', ' ORDER BY account_id) FILTER (NOT in_org), '') AS external_accounts
FROM (SELECT *, true AS in_org FROM inorg_grants UNION ALL SELECT *, false FROM external_grants)
GROUP BY resource_id
