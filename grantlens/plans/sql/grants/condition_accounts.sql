SELECT id AS attribute_id, resource_id, statement_no, account_id
FROM statement_admissions JOIN statement_objects USING (statement)
WHERE origin = 'attribute'
