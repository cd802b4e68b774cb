WITH timed AS (
  SELECT service, count(closed) AS closed_episodes, count(*) - count(closed) AS open_episodes,
    list_sort(list(date_sub('second', opened, closed)), 'ASC', 'NULLS LAST') AS seconds
  FROM public_episodes
  GROUP BY service
)
SELECT service, closed_episodes, open_episodes, list_avg(seconds) AS mean_seconds,
  seconds[(closed_episodes + 1) // 2] AS median_seconds, seconds[(closed_episodes * 9 + 9) // 10] AS p90_seconds,
  list_max(seconds) AS max_seconds
FROM timed
