WITH shape AS (
  SELECT coalesce(service, 'unknown') AS service, coalesce(effect, '') AS effect,
    array_to_string(principal_kinds, ', ') AS principal_kinds,
    array_to_string(list_sort(list_distinct([lower(name) FOR name IN actions])), ', ') AS actions,
    array_to_string(condition_keys, ', ') AS condition_keys,
    resource_id
  FROM statement_facts JOIN owned_resources USING (resource_id)
), counted AS (
  SELECT * EXCLUDE (resource_id), count(*) AS statements, count(DISTINCT resource_id) AS resources FROM shape
  GROUP BY ALL
)
SELECT *, statements / sum(statements) OVER (PARTITION BY service) AS service_share FROM counted
