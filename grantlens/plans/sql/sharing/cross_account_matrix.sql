WITH pair AS (
  SELECT owner_account, account_id, relation, count(DISTINCT arn) AS resources, count(DISTINCT service) AS services,
    count(DISTINCT arn) FILTER (service = 'iam' AND provider_type = 'Role') AS roles
  FROM grant_inventory
  WHERE relation IN ('in_org', 'external')
  GROUP BY ALL
)
SELECT *, (account_id, owner_account) IN (SELECT owner_account, account_id FROM pair) AS mutual FROM pair
