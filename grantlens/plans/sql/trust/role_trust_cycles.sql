SELECT src AS role_arn, least(src, min(dst)) AS ring_id, count(*) + 1 AS ring_size,
  src IN (SELECT reachable.role_arn FROM role_chain_reach AS reachable) AS reachable_from_outside
FROM role_distances
WHERE (dst, src) IN (SELECT src, dst FROM role_distances)
GROUP BY src
