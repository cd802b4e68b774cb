WITH entry AS (
  SELECT arn AS src
  FROM grant_inventory
  WHERE service = 'iam' AND provider_type = 'Role' AND relation IN ('public', 'external')
), way AS (
  SELECT src, dst, hops FROM role_distances SEMI JOIN entry USING (src) WHERE is_role
  UNION ALL
  SELECT src, src, 0 FROM entry
)
SELECT dst AS role_arn, min(hops) AS hops, first(src ORDER BY hops, src) AS entry_role FROM way GROUP BY dst
