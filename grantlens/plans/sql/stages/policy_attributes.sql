SELECT id AS attribute_id, resource_id, attr_value AS document
FROM resource_attribute
WHERE type = 'Metadata' AND attr_name = 'Policy' AND attr_value IS NOT NULL
