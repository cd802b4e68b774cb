SELECT uri, count(closed) AS closed_episodes, sum(date_sub('second', opened, closed))::BIGINT AS public_seconds,
  min(opened) AS first_opened, max(closed) AS last_closed, count(*) > count(closed) AS public_now,
  count(*) >= 3 AS flapping
FROM public_episodes
GROUP BY uri
HAVING closed_episodes > 0
