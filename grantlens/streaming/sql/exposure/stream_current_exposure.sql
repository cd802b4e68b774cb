SELECT uri, record_id, account_id, service, observed_at, grants, outsiders, access
FROM readings
WHERE is_newest AND access <> 'None'
