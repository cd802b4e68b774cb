SELECT reached.role_arn, reached.hops, reached.entry_role,
  min(src) FILTER (previous.hops + 1 = reached.hops AND previous.entry_role = reached.entry_role) AS previous_role,
  count(*) AS ways_in
FROM role_links
JOIN role_chain_reach AS previous ON previous.role_arn = src
JOIN role_chain_reach AS reached ON reached.role_arn = dst
WHERE reached.hops > 0 AND src <> dst
GROUP BY ALL
