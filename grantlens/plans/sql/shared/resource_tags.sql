-- The value of each tag of a resource, trimmed and in lower case.
SELECT resource_id, lower(attr_name) AS tag, arg_max(value, id) AS value
FROM (
  SELECT *, lower(regexp_replace(TRY_CAST(attr_value AS JSON) ->> '$', '^ +| +$', '', 'g')) AS value
  FROM resource_attribute
  WHERE type = 'Tag' AND json_type(TRY_CAST(attr_value AS JSON)) = 'VARCHAR'
)
WHERE value <> ''
GROUP BY ALL
