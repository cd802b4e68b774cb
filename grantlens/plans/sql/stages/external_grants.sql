SELECT *
FROM distinct_grants ANTI JOIN aws_organizations_account ON id = account_id
WHERE account_id NOT IN ('*', (SELECT account FROM report_metadata))
