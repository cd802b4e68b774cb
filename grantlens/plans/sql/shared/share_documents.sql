-- Every row of the share tables, and every crawled share, with its elements if the list is an array.
SELECT *, CASE WHEN json_type(TRY_CAST(document AS JSON)) = 'ARRAY' THEN document::JSON -> '$[*]' END AS elements
FROM (
  SELECT 'aws_ec2_snapshot' AS table_name, 'ec2' AS service, 'Snapshot' AS provider_type, uri AS arn,
    createvolumepermissions AS document, NULL::BIGINT AS record_id
  FROM aws_ec2_snapshot
  UNION ALL SELECT 'aws_ec2_image', 'ec2', 'Image', uri, launchpermissions, NULL FROM aws_ec2_image
  UNION ALL SELECT 'aws_rds_dbsnapshot', 'rds', 'DBSnapshot', uri, restore, NULL FROM aws_rds_dbsnapshot
  UNION ALL
  SELECT 'aws_rds_dbclustersnapshot', 'rds', 'DBClusterSnapshot', uri, restore, NULL FROM aws_rds_dbclustersnapshot
  UNION ALL
  SELECT DISTINCT 'crawl_record', service, provider_type, uri, payload, record_id
  FROM crawl_record
  WHERE service IN ('ec2', 'rds')
)
