SELECT coalesce(service, 'unknown') AS service, action_name, relation,
  regexp_matches(action_name, '[*?]') AS is_pattern,
  count(DISTINCT resource_id) AS resources, count(DISTINCT account_id) AS accounts
FROM (SELECT *, lower(unnest(if(actions = [], ['(none)'], actions))) AS action_name FROM outside_grants)
GROUP BY ALL
