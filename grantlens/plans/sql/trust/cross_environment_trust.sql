WITH placed AS (
  SELECT *, value AS env FROM owned_resources JOIN resource_tags USING (resource_id) WHERE tag = 'env'
)
SELECT DISTINCT trusting.arn, role.arn AS role_arn, role.env AS role_env
FROM statement_principals
JOIN statement_grants USING (statement, account_id)
JOIN statement_objects USING (statement)
JOIN placed AS trusting USING (resource_id)
JOIN placed AS role ON role.arn = principal AND role.service = 'iam' AND role.provider_type = 'Role'
WHERE trusting.env = 'prod' AND role.env <> 'prod'
