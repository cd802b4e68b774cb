SELECT provider_type, arn, account_id, in_org FROM share_grants
