SELECT * EXCLUDE (table_name) FROM findings_union WHERE table_name <> 'resource_attribute'
