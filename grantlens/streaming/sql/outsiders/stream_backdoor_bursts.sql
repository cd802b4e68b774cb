WITH sighting AS (
  SELECT DISTINCT ON (account_id, uri, outsider) account_id AS owner_account, outsider, service, observed_at
  FROM (SELECT *, unnest(outsider_list) AS outsider FROM readings)
  ANTI JOIN (SELECT arn AS uri, account_id AS outsider FROM grant_inventory) USING (uri, outsider)
  WHERE outsider <> ''
  ORDER BY observed_at, record_id
), windowed AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTES, observed_at, 'UTC') - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM sighting
)
SELECT window_start, owner_account, outsider, count(*) AS resources, count(DISTINCT service) AS services
FROM windowed
GROUP BY ALL
HAVING resources >= 5 AND services >= 3
