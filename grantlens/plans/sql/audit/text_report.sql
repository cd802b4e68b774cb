SELECT ordinal AS line_no,
  regexp_replace(
    concat(
      'Arn ', arn, ' Service ', service, ' Resource ', provider_type, ' Is Public ', is_public,
      ' External Accounts [', array_to_string(external_list, ','), '] In-Org Accounts [', inorg_accounts, ']'
    ),
    '[\r\n]', ' ', 'g'
  ) AS line
FROM audited_findings
