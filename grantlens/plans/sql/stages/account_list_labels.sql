SELECT arn, inorg_accounts, labels[1] AS inorg_label, external_accounts, labels[2] AS external_label
FROM audited_findings
