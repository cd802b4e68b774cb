WITH state AS (
  SELECT *, CASE
    WHEN id IN (SELECT resource_id FROM effective_grants) THEN 'reported'
    WHEN id IN (SELECT resource_id FROM policy_documents WHERE parsed IS NULL) THEN 'unreadable'
    WHEN id IN (SELECT resource_id FROM policy_attributes) THEN 'no_grant'
    ELSE 'no_policy'
  END AS state
  FROM aws_resource
)
SELECT coalesce(service, 'unknown') AS service, coalesce(provider_type, 'unknown') AS provider_type,
  count(*) AS resources,
  count(*) FILTER (state = 'reported') AS reported, count(*) FILTER (state = 'unreadable') AS unreadable,
  count(*) FILTER (state = 'no_grant') AS no_grant, count(*) FILTER (state = 'no_policy') AS no_policy
FROM state
GROUP BY ALL
