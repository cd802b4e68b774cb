SELECT resource_id, coalesce(inorg_accounts, '') AS inorg_accounts, coalesce(external_accounts, '') AS external_accounts
FROM granted_resources LEFT JOIN account_lists USING (resource_id)
