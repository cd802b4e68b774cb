SELECT row_number() OVER (ORDER BY rank, arn, old_ordinal) AS ordinal, arn, service, provider_type,
  array_to_string(inorg_list, ', ') AS inorg_accounts, array_to_string(external_list, ', ') AS external_accounts,
  is_public, ['Public', 'External Accounts', 'In-Org Accounts', 'Private'][rank + 1] AS access
FROM merged_findings
