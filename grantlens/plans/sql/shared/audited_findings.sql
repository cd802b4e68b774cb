-- The findings of the audited account's report, with the short labels of their two lists.
SELECT *, [
  CASE
    WHEN accounts = [] THEN '<NONE>'
    WHEN len(accounts) <= 8 THEN array_to_string(accounts, ', ') || ' (' || len(accounts) || ')'
    ELSE array_to_string(accounts[:8], ', ') || '...(+' || (len(accounts) - 8) || ')'
  END FOR accounts IN [inorg_list, external_list]
] AS labels
FROM judged_findings
WHERE NOT org_wide
