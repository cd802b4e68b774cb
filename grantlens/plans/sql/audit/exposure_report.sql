SELECT ordinal, arn, service, provider_type, inorg_accounts, external_accounts, is_public, access FROM audited_findings
