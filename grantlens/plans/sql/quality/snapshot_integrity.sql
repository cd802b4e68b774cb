WITH suspect (table_name, problem, subject) AS (
  SELECT 'aws_resource', 'repeated_key', uri FROM aws_resource
  UNION ALL
  SELECT table_name, 'repeated_key', arn FROM share_documents WHERE record_id IS NULL
  UNION ALL
  SELECT 'aws_organizations_account', 'repeated_key', id FROM aws_organizations_account
  UNION ALL
  SELECT 'resource_attribute', 'unreadable', resource_id::VARCHAR
  FROM policy_documents
  WHERE origin = 'attribute' AND parsed IS NULL
  UNION ALL
  SELECT table_name, 'unreadable', arn
  FROM share_documents
  WHERE record_id IS NULL AND document IS NOT NULL AND elements IS NULL
  UNION ALL
  SELECT 'resource_attribute', 'orphan', resource_id::VARCHAR
  FROM resource_attribute
  WHERE resource_id NOT IN (SELECT id FROM aws_resource)
  UNION ALL
  SELECT 'import_job', 'orphan', provider_account_id::VARCHAR
  FROM import_job
  WHERE provider_account_id NOT IN (SELECT id FROM provider_account)
  UNION ALL
  SELECT 'aws_resource', 'missing_field', id::VARCHAR
  FROM aws_resource
  WHERE service IS NULL OR provider_type IS NULL OR account_id IS NULL
)
SELECT *, count(*) AS row_count FROM suspect GROUP BY ALL HAVING problem <> 'repeated_key' OR count(*) > 1
