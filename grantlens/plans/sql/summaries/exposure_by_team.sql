SELECT coalesce(value, '(untagged)') AS team, count(*) AS findings,
  count(*) FILTER (rank = 0) AS public_count, count(*) FILTER (rank = 1) AS external_count,
  count(*) FILTER (rank = 2) AS inorg_count, count(*) FILTER (rank = 3) AS private_count,
  count(DISTINCT owner_account) AS owner_accounts
FROM judged_findings LEFT JOIN (FROM resource_tags WHERE tag = 'team') USING (resource_id)
WHERE org_wide AND resource_id IS NOT NULL
GROUP BY ALL
