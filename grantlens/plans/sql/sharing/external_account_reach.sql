WITH reach AS (
  SELECT account_id, count(DISTINCT arn) AS resources,
    count(DISTINCT arn) FILTER (service = 'iam' AND provider_type = 'Role') AS roles,
    count(DISTINCT owner_account) AS owner_accounts,
    string_agg(DISTINCT service, ', ' ORDER BY service) AS services
  FROM grant_inventory
  WHERE relation = 'external'
  GROUP BY account_id
), largest AS (
  SELECT account_id, first(owner_account ORDER BY resources DESC, owner_account) AS top_owner
  FROM cross_account_matrix
  GROUP BY account_id
)
SELECT * FROM reach JOIN largest USING (account_id)
