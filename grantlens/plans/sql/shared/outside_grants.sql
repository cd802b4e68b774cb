-- Each statement of a known resource with each public or external account that it grants.
SELECT *, if(account_id = '*', 'public', 'external') AS relation
FROM statement_grants JOIN statement_facts USING (statement) JOIN owned_resources USING (resource_id)
WHERE account_id = '*' OR (account_id <> owner_account AND account_id NOT IN (SELECT id FROM aws_organizations_account))
