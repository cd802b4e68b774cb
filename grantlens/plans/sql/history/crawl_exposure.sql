SELECT record_id, account_id, uri, service, observed_at, grants, outsiders, access FROM readings
