WITH granted AS (
  SELECT uri AS arn, record_id, observed_at, unnest(outsider_list || if(rank = 0, ['*'], [])) AS account_id
  FROM readings
  WHERE is_newest
), reviewed AS (
  SELECT arn, arg_max(grant_list, place) AS accepted
  FROM readings JOIN review_decisions ON uri = arn AND observed_at <= reviewed_at
  GROUP BY arn
), in_snapshot AS (
  SELECT arn, list(account_id) AS imported FROM grant_inventory GROUP BY arn
)
SELECT arn, review_id, reviewed_at, record_id, observed_at,
  string_agg(account_id, ', ' ORDER BY account_id) AS added_accounts
FROM granted JOIN review_decisions USING (arn) LEFT JOIN reviewed USING (arn) LEFT JOIN in_snapshot USING (arn)
WHERE verdict = 'intended' AND NOT list_contains(coalesce(accepted, imported, []), account_id)
GROUP BY ALL
