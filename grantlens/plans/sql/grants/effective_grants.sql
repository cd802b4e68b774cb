SELECT resource_id, account_id, count(*) AS statements
FROM statement_grants JOIN statement_objects USING (statement)
WHERE origin = 'attribute'
GROUP BY ALL
