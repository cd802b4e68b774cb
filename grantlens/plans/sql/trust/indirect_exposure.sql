SELECT dst AS arn, first(src ORDER BY hops, src) AS via_role, first(entry_role ORDER BY hops, src) AS entry_role,
  min(hops) + 1 AS hops, count(*) AS exposed_roles
FROM role_links JOIN role_chain_reach ON role_arn = src
WHERE NOT is_role AND dst NOT IN (SELECT arn FROM outside_grants)
GROUP BY dst
