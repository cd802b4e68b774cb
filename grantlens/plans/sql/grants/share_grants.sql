SELECT service, provider_type, arn, account_id, count(*) AS entries,
  bool_and(is_member AND account_id <> (SELECT account FROM report_metadata)) AS in_org
FROM snapshot_grants
WHERE resource_id IS NULL
GROUP BY service, provider_type, arn, account_id
