WITH RECURSIVE member AS (
  SELECT DISTINCT id FROM aws_organizations_account
), tie AS (
  SELECT DISTINCT unnest([owner_account, account_id]) AS src, unnest([account_id, owner_account]) AS dst
  FROM grant_inventory
  WHERE service = 'iam' AND provider_type = 'Role' AND relation = 'in_org' AND owner_account IN (FROM member)
), connected (account_id, other) AS (
  SELECT id, id FROM member
  UNION
  SELECT account_id, dst FROM connected JOIN tie ON src = other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size,
  (SELECT count(*) FROM tie WHERE src = account_id) AS neighbours
FROM connected
GROUP BY account_id
