WITH marked AS (
  SELECT *,
    (access, grant_list) IS DISTINCT FROM lag((access, grant_list)) OVER (PARTITION BY uri ORDER BY place) AS differs
  FROM readings
), numbered AS (
  SELECT *, count(*) FILTER (differs) OVER (PARTITION BY uri ORDER BY place) AS version_no FROM marked
)
SELECT uri, version_no, min(observed_at) AS valid_from,
  lead(min(observed_at)) OVER (PARTITION BY uri ORDER BY version_no) AS valid_to, access, grants, count(*) AS records
FROM numbered
GROUP BY uri, version_no, access, grants
