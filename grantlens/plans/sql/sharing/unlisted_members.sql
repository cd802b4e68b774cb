WITH signs AS (
  SELECT account_id,
    (SELECT count(DISTINCT uri) FROM aws_resource WHERE account_id = outsider.account_id) AS owned_resources,
    (SELECT count(*) FROM import_principals WHERE account = outsider.account_id) AS import_jobs,
    (SELECT count(DISTINCT record_id) FROM crawl_record WHERE account_id = outsider.account_id) AS crawl_records
  FROM (SELECT DISTINCT account_id FROM grant_inventory WHERE relation = 'external' AND account_id <> '') AS outsider
), unlisted AS (
  SELECT * FROM signs WHERE owned_resources + import_jobs + crawl_records > 0
), still_exposed AS (
  SELECT arn FROM grant_inventory
  WHERE relation = 'public' OR (relation = 'external' AND account_id NOT IN (SELECT account_id FROM unlisted))
)
SELECT account_id, owned_resources, import_jobs, crawl_records,
  count(DISTINCT arn) AS granted_resources, count(DISTINCT owner_account) AS owner_accounts,
  count(DISTINCT arn) FILTER (arn NOT IN (FROM still_exposed)) AS cleared_resources
FROM unlisted JOIN grant_inventory USING (account_id)
WHERE relation = 'external'
GROUP BY account_id, owned_resources, import_jobs, crawl_records
