SELECT provider_type, arn, account_id FROM permission_grantees WHERE account_id IS NOT NULL
