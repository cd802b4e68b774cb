WITH observed AS (
  SELECT *, received_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS arrived
  FROM readings
  WHERE observed_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), actual AS (
  SELECT * FROM observed QUALIFY place = max(place) OVER (PARTITION BY uri)
), known AS (
  SELECT * FROM observed WHERE arrived QUALIFY place = max(place) OVER (PARTITION BY uri)
)
SELECT uri, actual.record_id, actual.access, actual.outsiders, known.record_id AS known_record_id,
  known.access AS known_access, actual.rank <= 1 AND coalesce(known.rank, 4) > 1 AS blind_spot
FROM actual LEFT JOIN known USING (uri)
