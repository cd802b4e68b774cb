SELECT resource_id, account_id, count(*) AS denials
FROM effective_grants JOIN statement_facts USING (resource_id)
WHERE effect = 'Deny'
  AND NOT has_condition
  AND [name FOR name IN actions IF name = '*' OR ends_with(name, ':*')] <> []
  AND list_has_any(principals, ['*', account_id, 'arn:aws:iam::' || account_id || ':root'])
GROUP BY ALL
