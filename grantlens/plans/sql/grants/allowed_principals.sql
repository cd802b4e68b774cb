SELECT id AS attribute_id, resource_id, statement_no, principal, account_id
FROM statement_principals JOIN statement_objects USING (statement)
WHERE origin = 'attribute'
