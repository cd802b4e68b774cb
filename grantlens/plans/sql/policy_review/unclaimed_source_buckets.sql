WITH with_owner AS (
  SELECT statement FROM required_tests WHERE key IN ('aws:sourceaccount', 'aws:sourceowner') AND exact
), named AS (
  SELECT DISTINCT statement, resource_id, split_part(unnest(entries), '/', 1) AS bucket
  FROM statement_tests JOIN statement_facts USING (statement) ANTI JOIN with_owner USING (statement)
  WHERE effect = 'Allow' AND key = 'aws:sourcearn' AND operator NOT LIKE '%Not%'
)
SELECT resource_id, arn, bucket, regexp_matches(bucket, '[*?]') AS is_pattern, count(*) AS statements
FROM named JOIN owned_resources USING (resource_id)
WHERE bucket LIKE 'arn:aws:s3:::%' AND bucket NOT IN (SELECT uri FROM aws_resource)
GROUP BY ALL
