SELECT resource_id, bool_or(account_id = '*') AS is_public FROM effective_grants GROUP BY ALL
