SELECT time_bucket(INTERVAL 1 HOUR, observed_at, 'UTC') AS window_start, service,
  count(*) FILTER (rank = 0 AND NOT late) AS public_count, count(*) FILTER (rank = 1 AND NOT late) AS external_count,
  count(*) FILTER (rank = 2 AND NOT late) AS inorg_count, count(*) FILTER (rank = 3 AND NOT late) AS private_count,
  count(*) FILTER (rank = 4 AND NOT late) AS none_count, count(*) FILTER (late) AS late_count
FROM (SELECT *, received_at > observed_at + INTERVAL 24 HOURS AS late FROM readings)
GROUP BY ALL
