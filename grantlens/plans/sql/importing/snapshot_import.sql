WITH stored AS (
  SELECT 'aws_resource' AS table_name, uri, (SELECT count(*) FROM policy_attributes WHERE resource_id = id) AS documents
  FROM aws_resource
  UNION ALL
  SELECT table_name, arn, (document IS NOT NULL)::BIGINT FROM share_documents WHERE record_id IS NULL
), crawled AS (
  SELECT *,
    if(service IN ('ec2', 'rds'), lower(concat_ws('_', 'aws', service, provider_type)), 'aws_resource') AS table_name
  FROM readings
  WHERE is_newest
)
SELECT table_name, uri, count(*) AS row_count, sum(documents)::BIGINT AS documents, NULL::BIGINT AS record_id,
  'kept' AS change_type
FROM stored ANTI JOIN crawled USING (uri)
GROUP BY table_name, uri
UNION ALL
SELECT table_name, uri, 1, (payload IS NOT NULL)::BIGINT, record_id,
  if(EXISTS (FROM stored WHERE stored.table_name = crawled.table_name AND stored.uri = crawled.uri), 'updated',
    'inserted')
FROM crawled
WHERE outcome = 'present'
