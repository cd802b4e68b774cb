WITH held AS (
  SELECT account_id, arn, count(*) OVER (PARTITION BY account_id) AS size
  FROM grant_inventory
  WHERE relation = 'external' AND account_id <> ''
  GROUP BY account_id, arn
)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared_resources,
  count(*) / (a.size + b.size - count(*)) AS similarity
FROM held AS a JOIN held AS b ON a.arn = b.arn AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.size, b.size
HAVING shared_resources >= 3 AND similarity >= 0.5
