WITH guarded AS (
  SELECT statement FROM statement_tests WHERE operator = 'StringEquals' AND key = 'sts:externalid' AND entries <> []
)
SELECT resource_id, arn, account_id,
  count(*) FILTER (statement NOT IN (FROM guarded)) AS unguarded_statements,
  count(*) FILTER (statement IN (FROM guarded)) AS guarded_statements
FROM outside_grants
WHERE service = 'iam' AND provider_type = 'Role'
GROUP BY resource_id, arn, account_id
HAVING bool_or(statement NOT IN (FROM guarded))
