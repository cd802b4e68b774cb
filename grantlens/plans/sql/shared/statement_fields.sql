-- Every member of a statement at any depth: its path, its value and the scalar entries of that value.
-- Of a repeated name only the last counts.
WITH RECURSIVE field AS (
  SELECT statement, []::VARCHAR[] AS path, value FROM statement_objects
  UNION ALL
  SELECT statement, list_append(path, names[place]), child
  FROM (
    SELECT statement, path, json_keys(value) AS names, unnest(value -> '$.*') AS child,
      generate_subscripts(json_keys(value), 1) AS place
    FROM field
  )
  WHERE NOT list_contains(names[place + 1:], names[place])
)
SELECT *, [
  item ->> '$' FOR item IN if(json_type(value) = 'ARRAY', value -> '$[*]', [value])
  IF json_type(item) NOT IN ('OBJECT', 'ARRAY', 'NULL')
] AS entries
FROM field
