WITH timed AS (
  SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY account_id ORDER BY observed_at) + INTERVAL 30 MINUTES
    AS paused
  FROM (SELECT DISTINCT * FROM crawl_record WHERE observed_at IS NOT NULL)
), numbered AS (
  SELECT *, count(*) FILTER (paused) OVER (PARTITION BY account_id ORDER BY observed_at) AS session_no FROM timed
)
SELECT account_id, min(observed_at) AS session_start, max(observed_at) AS session_end, count(*) AS records,
  count(*) - count(*) FILTER (outcome IN ('present', 'deleted')) AS failed_records, max(received_at) AS last_received
FROM numbered
GROUP BY account_id, session_no
