SELECT owner_account, outsider, min(observed_at) AS first_seen,
  first(record_id ORDER BY observed_at, record_id) AS first_record_id,
  first(uri ORDER BY observed_at, record_id) AS first_uri, count(DISTINCT uri) AS resources
FROM (SELECT *, account_id AS owner_account, unnest(outsider_list) AS outsider FROM readings)
ANTI JOIN (SELECT owner_account, account_id AS outsider FROM grant_inventory) USING (owner_account, outsider)
GROUP BY ALL
