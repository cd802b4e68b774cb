-- From each role to every ARN that has a statement which names the role and grants its account.
WITH role AS (SELECT uri FROM aws_resource WHERE service = 'iam' AND provider_type = 'Role')
SELECT DISTINCT principal AS src, arn AS dst, arn IN (FROM role) AS is_role
FROM statement_principals
JOIN statement_grants USING (statement, account_id)
JOIN statement_objects USING (statement)
JOIN owned_resources USING (resource_id)
WHERE principal IN (FROM role)
