-- Every policy text, from an attribute or a crawl record, with its JSON if that is an object.
SELECT *, CASE WHEN json_type(TRY_CAST(document AS JSON)) = 'OBJECT' THEN document::JSON END AS parsed
FROM (
  SELECT 'attribute' AS origin, attribute_id AS id, resource_id, document FROM policy_attributes
  UNION
  SELECT 'record', record_id, NULL, payload FROM crawl_record WHERE service NOT IN ('ec2', 'rds')
)
