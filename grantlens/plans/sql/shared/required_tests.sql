-- The tests that a request can only pass by having a listed value, and whether those are free of patterns.
SELECT statement, key, entries, NOT regexp_matches(array_to_string(entries, ''), '[*?]') AS exact
FROM statement_tests
WHERE entries <> [] AND replace(operator, 'ForAnyValue:', '')
  IN ('StringEquals', 'StringEqualsIgnoreCase', 'StringLike', 'ArnEquals', 'ArnLike')
