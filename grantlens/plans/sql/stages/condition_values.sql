SELECT * REPLACE (unnest([
  item ->> '$' FOR item IN if(json_type(value) = 'ARRAY', value::JSON -> '$[*]', [value::JSON])
  IF json_type(item) NOT IN ('OBJECT', 'ARRAY', 'NULL')
]) AS value)
FROM condition_union
