SELECT id, uri, service, provider_type, account_id
FROM aws_resource JOIN supported_types ON service = supported_service
WHERE types IS NULL OR list_contains(types, provider_type)
