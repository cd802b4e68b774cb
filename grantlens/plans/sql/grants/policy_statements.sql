SELECT id AS attribute_id, resource_id, statement_no, sid, effect, has_condition
FROM statement_facts
WHERE origin = 'attribute'
