-- Each valid crawl record with its grants, its outsiders, its class and its place in the URI's time order.
WITH granted AS (
  SELECT id AS record_id, account_id AS grantee
  FROM statement_grants JOIN statement_objects USING (statement)
  WHERE origin = 'record'
  UNION
  SELECT record_id, account_id FROM share_elements WHERE account_id IS NOT NULL
), valid AS (
  SELECT DISTINCT * FROM crawl_record
  WHERE record_id IN (SELECT record_id FROM crawl_validation WHERE verdict = 'valid')
), listed AS (
  SELECT valid.*,
    list_sort(list_distinct(list(grantee))) AS grant_list,
    list_sort(list_distinct(list(if(member.id IS NULL AND grantee NOT IN ('*', account_id), grantee, NULL))))
      AS outsider_list
  FROM valid
  LEFT JOIN granted ON granted.record_id = valid.record_id AND outcome = 'present'
  LEFT JOIN aws_organizations_account AS member ON member.id = grantee
  GROUP BY ALL
)
SELECT *,
  array_to_string(grant_list, ', ') AS grants,
  array_to_string(outsider_list, ', ') AS outsiders,
  CASE
    WHEN list_contains(grant_list, '*') THEN 0
    WHEN outsider_list <> [] OR (service IN ('ec2', 'rds') AND list_contains(grant_list, account_id)) THEN 1
    WHEN grant_list = [] THEN 4
    WHEN grant_list = [account_id] THEN 3
    ELSE 2
  END AS rank,
  ['Public', 'External Accounts', 'In-Org Accounts', 'Private', 'None'][rank + 1] AS access,
  row_number() OVER (PARTITION BY uri ORDER BY observed_at, record_id) AS place,
  place = count(*) OVER (PARTITION BY uri) AS is_newest
FROM listed
