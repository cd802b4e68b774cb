WITH side AS (
  SELECT arn, false AS merged, rank, external_list FROM audited_findings
  UNION ALL
  SELECT arn, true, rank, external_list FROM merged_findings
), compared AS (
  SELECT arn,
    min(if(merged, 4, rank)) AS old_rank,
    min(if(merged, rank, 4)) AS new_rank,
    list_sort(list_distinct(flatten(list(if(merged, [], external_list))) || ['*'])) AS old_accounts,
    list_sort(list_distinct(flatten(list(if(merged, external_list, []))) || ['*'])) AS new_accounts,
    ['Public', 'External Accounts', 'In-Org Accounts', 'Private', 'None'] AS classes
  FROM side
  GROUP BY arn
)
SELECT arn,
  CASE
    WHEN old_rank = 4 THEN 'new'
    WHEN new_rank = 4 THEN 'resolved'
    WHEN new_rank < old_rank THEN 'escalated'
    WHEN new_rank > old_rank THEN 'reduced'
    ELSE 'regranted'
  END AS change_type,
  classes[old_rank + 1] AS access_before,
  classes[new_rank + 1] AS access_after,
  array_to_string([id FOR id IN new_accounts IF NOT list_contains(old_accounts, id)], ', ') AS added_accounts,
  array_to_string([id FOR id IN old_accounts IF NOT list_contains(new_accounts, id)], ', ') AS removed_accounts
FROM compared
WHERE old_rank <> new_rank OR old_accounts <> new_accounts
