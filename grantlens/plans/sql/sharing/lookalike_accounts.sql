WITH outsider AS (
  SELECT account_id, count(DISTINCT arn) AS resources FROM grant_inventory WHERE relation = 'external' GROUP BY ALL
), pair AS (
  -- `place` is where the two ids first differ.
  SELECT DISTINCT account_id AS typed, id AS meant, resources,
    [n FOR n IN range(1, length(id) + 2) IF account_id[n:n] <> id[n:n]][1] AS place
  FROM outsider JOIN aws_organizations_account ON abs(length(account_id) - length(id)) <= 1
)
SELECT typed AS account_id, meant AS member_id,
  CASE
    WHEN length(typed) = length(meant) AND typed[place + 1:] = meant[place + 1:] THEN 'changed'
    WHEN length(typed) < length(meant) AND typed[place:] = meant[place + 1:] THEN 'missing'
    WHEN length(typed) > length(meant) AND typed[place + 1:] = meant[place:] THEN 'extra'
    WHEN typed[place:] = meant[place + 1:place + 1] || meant[place:place] || meant[place + 2:] THEN 'swapped'
  END AS slip,
  resources
FROM pair
WHERE slip IS NOT NULL
