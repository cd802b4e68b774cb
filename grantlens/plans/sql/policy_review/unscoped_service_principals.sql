WITH scoped AS (
  SELECT statement
  FROM statement_tests
  WHERE key IN ('aws:sourceaccount', 'aws:sourcearn', 'aws:sourceowner') AND entries <> []
    AND NOT list_contains(entries, '*')
), named AS (
  SELECT resource_id, unnest(service_principals) AS service_principal
  FROM statement_facts ANTI JOIN scoped USING (statement)
  WHERE effect = 'Allow'
)
SELECT resource_id, arn, service, service_principal, count(*) AS statements
FROM named JOIN owned_resources USING (resource_id)
GROUP BY ALL
