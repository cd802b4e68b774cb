SELECT id AS attribute_id, resource_id, statement_no, written_key AS key, test.value::VARCHAR AS value
FROM statement_tests AS test JOIN statement_objects USING (statement)
WHERE origin = 'attribute' AND narrows AND operator = 'ArnEquals'
