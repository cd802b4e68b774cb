SELECT ordinal, arn, ['red', 'orange', 'yellow', 'green'][rank + 1] AS color,
  if(is_public, 'yes', 'no') AS public_label,
  labels[1] AS inorg_label, labels[2] AS external_label
FROM audited_findings
