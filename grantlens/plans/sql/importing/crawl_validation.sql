SELECT record_id,
  CASE
    WHEN uri IS NULL OR service IS NULL OR provider_type IS NULL OR observed_at IS NULL THEN 'missing_field'
    WHEN outcome IS NULL OR outcome NOT IN ('present', 'deleted') THEN 'not_read'
    WHEN supported_service IS NULL OR NOT list_contains(types, provider_type) THEN 'out_of_scope'
    WHEN outcome = 'deleted' OR payload IS NULL THEN 'valid'
    WHEN json_type(TRY_CAST(payload AS JSON)) = if(service IN ('ec2', 'rds'), 'ARRAY', 'OBJECT') THEN 'valid'
    ELSE 'unreadable'
  END AS verdict,
  count(*) AS deliveries
FROM crawl_record LEFT JOIN supported_types ON service = supported_service
GROUP BY ALL
