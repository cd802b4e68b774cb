WITH RECURSIVE edge AS (
  SELECT owner_account AS src, account_id AS dst, resources / sum(resources) OVER (PARTITION BY owner_account) AS part
  FROM cross_account_matrix
), node AS (
  SELECT account_id, count(*) OVER () AS n FROM (SELECT src AS account_id FROM edge UNION SELECT dst FROM edge)
), ranked (iteration, account_id, n, score) AS (
  SELECT 0, account_id, n, 1 / n FROM node
  UNION ALL
  SELECT iteration + 1, account_id, n,
    0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(passes_on, 0, score)) OVER () / n)
  FROM (SELECT *, account_id IN (SELECT src FROM edge) AS passes_on FROM ranked WHERE iteration < 20)
  LEFT JOIN (
    SELECT dst AS account_id, sum(score * part) AS received FROM ranked JOIN edge ON src = ranked.account_id
    GROUP BY dst
  ) USING (account_id)
)
SELECT account_id, account_id IN (SELECT id FROM aws_organizations_account) AS in_org, score
FROM ranked
WHERE iteration = 20
