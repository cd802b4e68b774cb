-- The principals of Allow statements with their accounts.
SELECT statement, principal,
  if(regexp_full_match(principal, '\*|[0-9]+'), principal, split_part(principal, ':', 5)) AS account_id
FROM (SELECT statement, unnest(principals) AS principal FROM statement_facts WHERE effect = 'Allow')
