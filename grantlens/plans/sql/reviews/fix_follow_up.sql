WITH followed AS (
  SELECT arn, reviewed_at, review_id, min(observed_at) FILTER (rank > 1) AS first_closed,
    arg_max(access, place) AS access
  FROM review_decisions LEFT JOIN readings ON uri = arn AND observed_at > reviewed_at
  WHERE verdict = 'unintended'
  GROUP BY arn, reviewed_at, review_id
)
SELECT *,
  CASE
    WHEN access IS NULL THEN 'unverified'
    WHEN access NOT IN ('Public', 'External Accounts') THEN 'fixed'
    WHEN first_closed IS NULL THEN 'still_open'
    ELSE 'reopened'
  END AS fix_state
FROM followed
