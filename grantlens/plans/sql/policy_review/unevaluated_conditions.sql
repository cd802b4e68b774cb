WITH limited AS (
  SELECT statement
  FROM statement_tests
  WHERE operator = 'StringEquals' AND key = 'aws:principalorgid'
  GROUP BY statement
  HAVING list_distinct(flatten(list(entries))) = [(SELECT organization FROM report_metadata)]
)
SELECT resource_id, arn,
  count(*) FILTER (condition_keys = []) AS open_statements,
  count(*) FILTER (condition_keys <> []) AS conditional_statements,
  array_to_string(list_sort(list_distinct(flatten(list(condition_keys)))), ', ') AS condition_keys,
  bool_and(statement IN (FROM limited)) AS org_limited
FROM outside_grants
WHERE account_id = '*'
GROUP BY resource_id, arn
