-- Each stretch in which a URI was public.
WITH opening AS (
  SELECT * FROM readings QUALIFY rank = 0 AND lag(rank, 1, 4) OVER (PARTITION BY uri ORDER BY place) > 0
)
SELECT uri, service, observed_at AS opened,
  (
    SELECT min(later.observed_at) FROM readings AS later
    WHERE later.uri = opening.uri AND later.place > opening.place AND later.rank > 0
  ) AS closed
FROM opening
