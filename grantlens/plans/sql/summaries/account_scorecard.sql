WITH card AS (
  SELECT account_id, bool_or(in_org) AS in_org, count(rank) AS findings,
    count(*) FILTER (rank = 0) AS public_count, count(*) FILTER (rank = 1) AS external_count,
    count(*) FILTER (rank = 2) AS inorg_count, count(*) FILTER (rank = 3) AS private_count,
    count(DISTINCT outsider) AS external_grantees
  FROM (
    SELECT owner_account AS account_id, false AS in_org, rank, NULL AS outsider FROM judged_findings WHERE org_wide
    UNION ALL SELECT id, true, NULL, NULL FROM aws_organizations_account
    UNION ALL SELECT owner_account, false, NULL, account_id FROM grant_inventory WHERE relation = 'external'
  )
  GROUP BY account_id
)
SELECT *, rank() OVER (ORDER BY public_count DESC, external_count DESC) AS risk_rank FROM card
