SELECT ordinal AS record_no, arn, coalesce(service, '') AS service, coalesce(provider_type, '') AS provider_type,
  access, inorg_accounts, external_accounts, is_public::VARCHAR AS is_public
FROM audited_findings
