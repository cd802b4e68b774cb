WITH record (table_name, fields) AS (
  SELECT 'aws_resource', to_json(stored) FROM aws_resource AS stored
  UNION ALL SELECT 'resource_attribute', to_json(stored) FROM resource_attribute AS stored
  UNION ALL SELECT 'aws_organizations_account', to_json(stored) FROM aws_organizations_account AS stored
  UNION ALL SELECT 'aws_ec2_snapshot', to_json(stored) FROM aws_ec2_snapshot AS stored
  UNION ALL SELECT 'aws_ec2_image', to_json(stored) FROM aws_ec2_image AS stored
  UNION ALL SELECT 'aws_rds_dbsnapshot', to_json(stored) FROM aws_rds_dbsnapshot AS stored
  UNION ALL SELECT 'aws_rds_dbclustersnapshot', to_json(stored) FROM aws_rds_dbclustersnapshot AS stored
  UNION ALL SELECT 'import_job', to_json(stored) FROM import_job AS stored
  UNION ALL SELECT 'provider_account', to_json(stored) FROM provider_account AS stored
), cell AS (
  SELECT table_name, unnest(json_keys(fields)) AS column_name, unnest(fields -> '$.*') AS value FROM record
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value ->> '$') AS null_count,
  count(DISTINCT value ->> '$') AS distinct_count,
  sum(if(json_type(value) = 'VARCHAR' AND column_name NOT LIKE '%_date', strlen(value ->> '$'), 0))::BIGINT
    AS text_bytes
FROM cell
GROUP BY ALL
