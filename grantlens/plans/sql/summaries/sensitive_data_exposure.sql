WITH tagged AS (
  SELECT resource_id, any_value(value) FILTER (tag = 'data-class') AS data_class,
    any_value(value) FILTER (tag = 'env') AS env, any_value(value) FILTER (tag = 'team') AS team
  FROM resource_tags
  GROUP BY resource_id
)
SELECT resource_id, arn, owner_account, access, external_accounts AS outsiders, data_class, env, team
FROM judged_findings JOIN tagged USING (resource_id)
WHERE org_wide AND rank <= 1 AND data_class = 'restricted'
