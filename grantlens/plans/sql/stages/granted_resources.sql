SELECT DISTINCT resource_id FROM effective_grants
