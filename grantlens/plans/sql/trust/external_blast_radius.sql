WITH direct AS (
  SELECT account_id, arn FROM grant_inventory WHERE relation = 'external'
), reached AS (
  SELECT account_id, arn, min(hops) AS hops
  FROM (
    SELECT account_id, dst AS arn, hops FROM direct JOIN role_distances ON src = direct.arn
    UNION ALL
    SELECT account_id, arn, 0 FROM direct
  )
  GROUP BY ALL
)
SELECT account_id, count(*) FILTER (hops = 0) AS direct_resources, count(*) AS reachable_resources,
  count(*) FILTER (arn IN (SELECT uri FROM aws_resource WHERE service = 'iam' AND provider_type = 'Role'))
    AS reachable_roles,
  max(hops) AS max_hops
FROM reached
GROUP BY account_id
