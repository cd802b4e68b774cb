SELECT provider_type, arn, account_id FROM wildcard_grantees WHERE account_id IS NOT NULL
