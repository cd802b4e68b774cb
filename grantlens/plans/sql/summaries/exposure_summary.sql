WITH finding AS (
  SELECT coalesce(service, 'unknown') AS service, coalesce(provider_type, 'unknown') AS provider_type, rank
  FROM audited_findings
), leveled AS (
  SELECT 'type' AS summary_level, * FROM finding
  UNION ALL SELECT 'service', service, 'ALL', rank FROM finding
  UNION ALL SELECT 'all', 'ALL', 'ALL', rank FROM finding
)
SELECT summary_level, service, provider_type, count(*) AS findings,
  count(*) FILTER (rank = 0) AS public_count, count(*) FILTER (rank = 1) AS external_count,
  count(*) FILTER (rank = 2) AS inorg_count, count(*) FILTER (rank = 3) AS private_count,
  count(*) FILTER (rank <= 1) / count(*) AS exposed_share
FROM leveled
GROUP BY ALL
