SELECT resource_id, arn, service, provider_type, inorg_accounts, external_accounts, is_public, access
FROM audited_findings
WHERE table_name = 'resource_attribute'
