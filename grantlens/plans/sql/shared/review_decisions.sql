-- The latest conclusive review of each URI.
SELECT uri AS arn, review_id, reviewed_at, verdict
FROM finding_review
WHERE verdict IN ('intended', 'unintended')
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY reviewed_at DESC, review_id DESC) = 1
