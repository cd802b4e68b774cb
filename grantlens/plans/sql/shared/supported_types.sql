-- The supported services with their resource types. Null stands for every type.
FROM (VALUES
  ('acm-pca', ['CertificateAuthority']), ('apigateway', ['RestApi']), ('ec2', ['Image', 'Snapshot']),
  ('ecr', ['Repository']), ('efs', ['FileSystem']), ('es', ['Domain']), ('glacier', ['Vault']), ('iam', ['Role']),
  ('kms', ['Key']), ('lambda', ['Alias', 'Function', 'LayerVersion']), ('logs', ['LogGroup', 'ResourcePolicies']),
  ('organizations', NULL), ('rds', ['DBSnapshot', 'DBClusterSnapshot']), ('s3', ['Bucket']),
  ('secretsmanager', ['Secret']), ('ses', ['Identity']), ('sns', ['Topic']), ('sqs', ['Queue'])
) AS supported (supported_service, types)
