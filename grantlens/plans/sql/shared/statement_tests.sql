-- The tests in each statement's condition.
SELECT statement, path[2] AS operator, path[3] AS written_key, lower(path[3]) AS key, value, entries,
  (operator = 'StringEquals'
    AND key IN ('aws:principalaccount', 'aws:sourceaccount', 'aws:sourceowner', 'kms:calleraccount'))
  OR (operator IN ('StringEquals', 'ArnEquals') AND key IN ('aws:principalarn', 'aws:sourcearn')) AS narrows
FROM statement_fields
WHERE path[1] = 'Condition' AND len(path) = 3
