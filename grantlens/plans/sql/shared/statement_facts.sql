-- One row per statement with what the jobs ask of it. Lists are distinct and sorted.
WITH fact AS (
  SELECT statement,
    any_value(entries[1]) FILTER (path = ['Sid'] AND json_type(value) = 'VARCHAR') AS sid,
    any_value(entries[1]) FILTER (path = ['Effect'] AND json_type(value) = 'VARCHAR') AS effect,
    bool_or(len(path) = 2 AND path[1] = 'Condition') AS has_condition,
    bool_or(path = ['Principal'] AND json_type(value) = 'VARCHAR' AND entries = ['*']) AS lone_wildcard,
    flatten(list(if(path = ['Principal', 'AWS'], entries, []))) AS principals,
    flatten(list(if(path = ['Principal', 'Service'], entries, []))) AS services,
    flatten(list(if(path = ['Principal', 'Federated'], entries, []))) AS providers,
    flatten(list(if(path = ['Action'], entries, []))) AS actions,
    list(if(len(path) = 2 AND path[1] = 'Principal', path[2], NULL)) AS kinds,
    list(if(len(path) = 3 AND path[1] = 'Condition', path[2] || '/' || lower(path[3]), NULL)) AS condition_keys
  FROM statement_fields
  GROUP BY statement
)
SELECT statement, origin, id, resource_id, statement_no, sid, effect, has_condition,
  if(lone_wildcard, ['*'], list_sort(list_distinct(principals))) AS principals,
  if(lone_wildcard, ['AWS'], list_sort(list_distinct(kinds))) AS principal_kinds,
  list_sort(list_distinct(services)) AS service_principals,
  list_sort(list_distinct(providers)) AS identity_providers,
  list_sort(list_distinct(actions)) AS actions,
  list_sort(list_distinct(condition_keys)) AS condition_keys
FROM statement_objects JOIN fact USING (statement)
