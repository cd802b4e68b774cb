SELECT resource_id, account_id FROM effective_grants
