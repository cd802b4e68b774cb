SELECT owner_account, ordinal, arn, service, provider_type, inorg_accounts, external_accounts, is_public, access
FROM judged_findings
WHERE org_wide
