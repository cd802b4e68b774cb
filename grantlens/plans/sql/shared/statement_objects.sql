-- Every statement that is an object. `statement` identifies it in the relations built on this one.
WITH stated AS (
  SELECT *, list_where(parsed -> '$.*', [name = 'Statement' FOR name IN json_keys(parsed)])[-1] AS stated
  FROM policy_documents
), listed AS (
  SELECT *, if(json_type(stated) = 'ARRAY', stated -> '$[*]', [stated]) AS items FROM stated
), numbered AS (
  SELECT origin, id, resource_id, generate_subscripts(items, 1) AS statement_no, unnest(items) AS value FROM listed
)
SELECT concat_ws('/', origin, id, statement_no) AS statement, * FROM numbered WHERE json_type(value) = 'OBJECT'
