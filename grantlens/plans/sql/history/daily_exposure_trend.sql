WITH dated AS (
  SELECT *, make_timestamp(epoch_us(observed_at))::DATE AS since FROM readings
), held AS (
  SELECT *, coalesce(lead(since) OVER (PARTITION BY uri ORDER BY place), max(since) OVER () + 1) AS until FROM dated
), daily AS (
  SELECT report_day, service, access, count(*) AS resources
  FROM (SELECT *, since + unnest(range(until - since))::INTEGER AS report_day FROM held WHERE access <> 'None')
  GROUP BY ALL
)
SELECT today.*, today.resources - coalesce(yesterday.resources, 0) AS day_change
FROM daily AS today
LEFT JOIN daily AS yesterday
  ON yesterday.report_day = today.report_day - 1 AND yesterday.service = today.service
    AND yesterday.access = today.access
