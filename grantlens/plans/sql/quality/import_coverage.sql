WITH job AS (
  SELECT account AS account_id, end_date, provider
  FROM import_principals LEFT JOIN completed_imports USING (id)
  WHERE account <> ''
), imported AS (
  SELECT account_id, count(*) AS jobs, count(end_date) AS complete_jobs, max(end_date) AS last_import,
    first(provider ORDER BY end_date DESC NULLS LAST, provider NULLS LAST) AS provider
  FROM job
  GROUP BY account_id
)
SELECT account_id, in_org IS NOT NULL AS in_org, coalesce(jobs, 0) AS jobs, coalesce(complete_jobs, 0) AS complete_jobs,
  last_import, if(starts_with(provider, 'OrgDummy'), '<NONE>', provider) AS organization,
  CASE
    WHEN last_import IS NULL THEN 'never'
    WHEN last_import + INTERVAL 168 HOURS < max(last_import) OVER () THEN 'stale'
    ELSE 'fresh'
  END AS freshness
FROM imported
FULL JOIN (SELECT DISTINCT id AS account_id, true AS in_org FROM aws_organizations_account) USING (account_id)
