WITH estate AS (SELECT owner_account, count(DISTINCT arn) AS owner_resources FROM grant_inventory GROUP BY ALL)
SELECT owner_account, account_id, resources, services, owner_resources, resources / owner_resources AS coverage,
  count(*) OVER (PARTITION BY account_id) - 1 AS other_owners
FROM cross_account_matrix JOIN estate USING (owner_account)
WHERE relation = 'external' AND account_id <> ''
QUALIFY resources >= 5 AND services >= 3 AND coverage >= 0.5
