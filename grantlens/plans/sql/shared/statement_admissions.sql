-- The accounts that each statement's condition admits.
SELECT DISTINCT statement, coalesce(if(starts_with(entry, 'arn:'), split_part(entry, ':', 5), entry), '*') AS account_id
FROM statement_objects
LEFT JOIN (SELECT statement, unnest(entries) AS entry FROM statement_tests WHERE narrows) USING (statement)
