-- The fewest links from each role that leads anywhere to every other ARN that it can reach.
WITH RECURSIVE reached (src, dst, hops, is_role) USING KEY (src, dst) AS (
  SELECT src, dst, 1::BIGINT, is_role FROM role_links
  UNION ALL
  SELECT DISTINCT reached.src, link.dst, reached.hops + 1, link.is_role
  FROM reached JOIN role_links AS link ON link.src = reached.dst
  WHERE NOT EXISTS (FROM recurring.reached AS known WHERE known.src = reached.src AND known.dst = link.dst)
)
SELECT * FROM reached WHERE src <> dst
