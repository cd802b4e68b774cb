WITH held AS (
  SELECT *, arn IN (SELECT arn FROM grant_inventory WHERE relation IN ('public', 'external')) AS exposed
  FROM grant_inventory
  WHERE relation = 'in_org'
)
SELECT id AS account_id, bool_or(account_status IS NOT DISTINCT FROM 'SUSPENDED') AS suspended,
  count(DISTINCT arn) AS resources, count(DISTINCT owner_account) AS owner_accounts,
  count(DISTINCT arn) FILTER (NOT exposed) AS newly_exposed
FROM aws_organizations_account LEFT JOIN held ON held.account_id = id
GROUP BY id
