WITH compared AS (
  SELECT this.*, earlier.record_id AS previous_record_id, earlier.grant_list AS previous_list,
    unnest(this.grant_list || earlier.grant_list) AS grantee
  FROM readings AS this JOIN readings AS earlier ON earlier.uri = this.uri AND earlier.place = this.place - 1
)
SELECT record_id, previous_record_id, uri, observed_at, grantee,
  if(list_contains(grant_list, grantee), 'added', 'removed') AS change_type,
  CASE
    WHEN grantee = '*' THEN 'public'
    WHEN grantee = account_id THEN 'owner'
    WHEN grantee IN (SELECT id FROM aws_organizations_account) THEN 'in_org'
    ELSE 'external'
  END AS relation
FROM compared
WHERE list_contains(grant_list, grantee) <> list_contains(previous_list, grantee)
