SELECT resource_id, arn, principal, account_id, count(*) AS statements
FROM allowed_principals JOIN owned_resources USING (resource_id)
WHERE starts_with(principal, 'arn:aws:iam::' || account_id || ':role/')
  AND account_id IN (SELECT account_id FROM aws_resource)
  AND principal NOT IN (SELECT uri FROM aws_resource)
GROUP BY ALL
