SELECT record_id, uri, account_id, observed_at, lag(access) OVER in_time AS previous_access, access, outsiders
FROM readings
WINDOW in_time AS (PARTITION BY uri ORDER BY place)
QUALIFY rank <= 1 AND rank < lag(rank, 1, 4) OVER in_time
