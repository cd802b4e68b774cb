-- The accounts that each statement grants: named ones that are admitted, and admitted ones if anyone is named.
SELECT statement, account_id
FROM statement_principals AS named
WHERE EXISTS (
  FROM statement_admissions AS admitted
  WHERE admitted.statement = named.statement AND admitted.account_id IN ('*', named.account_id)
)
UNION
SELECT statement, account_id
FROM statement_admissions
WHERE statement IN (SELECT statement FROM statement_principals WHERE account_id = '*')
