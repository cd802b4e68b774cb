WITH shared AS (
  SELECT service, arn,
    count(DISTINCT account_id) FILTER (relation = 'external') AS external_count,
    count(DISTINCT account_id) FILTER (relation = 'in_org') AS inorg_count,
    bool_or(relation = 'public') AS is_public
  FROM grant_inventory
  GROUP BY ALL
)
SELECT service, row_number() OVER (PARTITION BY service ORDER BY external_count DESC, arn) AS place, * EXCLUDE (service)
FROM shared
WHERE external_count > 0
QUALIFY place <= 20
