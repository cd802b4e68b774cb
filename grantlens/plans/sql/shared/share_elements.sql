-- Every element of a share list, as JSON text with sorted names, and the account that it names, or null.
WITH item AS (
  SELECT * EXCLUDE (document, elements), unnest(elements) AS value FROM share_documents
), opened AS (
  SELECT *, map_from_entries([
    (name, list_where(value -> '$.*', [other = name FOR other IN json_keys(value)])[-1])
    FOR name IN list_sort(list_distinct(json_keys(value)))
  ]) AS members
  FROM item
), named AS (
  SELECT *, CASE
    WHEN service = 'rds' THEN value
    WHEN json_type(members['Group']) <> 'NULL' THEN members['Group']
    ELSE members['UserId']
  END AS name
  FROM opened
)
SELECT * EXCLUDE (value, members, name),
  if(json_type(value) = 'OBJECT', to_json(members), value)::VARCHAR AS element,
  if(json_type(name) IN ('OBJECT', 'ARRAY'), NULL, regexp_replace(name ->> '$', '(?i)^all$', '*')) AS account_id
FROM named
